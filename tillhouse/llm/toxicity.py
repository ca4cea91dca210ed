"""Score document toxicity using a learned lexicon with fuzzy matching for misspellings.

Spark counts words and stems in labelled documents. Those that occur mostly in toxic documents form
the lexicon, and words from clean documents that only fuzzy-match a term are allowlisted. Each match
is weighted by its context: lower inside quotation marks or near reported speech, higher near a
second-person pronoun. Logistic regression converts the weighted sums into a probability.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    desc,
    least,
    lit,
    log,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.arrays import item_lengths, lengths_to_offsets
from tillhouse.llm.frames import materialize_rows, utf8_bytes, with_struct_fields
from tillhouse.llm.lexicon import MAX_TERM_LENGTH, NO_MATCH, Lexicon
from tillhouse.llm.near_duplicates import find_near_duplicate_groups
from tillhouse.llm.pieces import PretokenCache
from tillhouse.llm.tasks import (
    decoded,
    iter_chunks,
    map_partition_batches,
    make_text_udf,
)
from tillhouse.operators.keys import first_per_key

# Matches words (including symbols that mask inner letters), quotation marks and newlines.
# Repeated asterisks are masking only after a word's first one or two letters; later, emphasis.
_TOKEN_PATTERN = re.compile(r'(?:[^\W\d]{1,2}\*{2,})?\w+(?:[@$*!]\w+)*|["“”„«»\n]')
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_CLOSING_QUOTES = {'"': '"', "“": "”", "„": "“”", "«": "»", "»": "«"}
# Cues for reported speech and direct address in English, German, French and Spanish.
_REPORTED_SPEECH_WORDS = frozenset(
    """said says wrote writes quoted quote called word term slur insult
    sagte schrieb nannte wort begriff
    dit écrit appelé mot terme
    dijo escribió llamó palabra""".split()
)
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself du dich dein deine tu toi vous tú eres usted".split()
)
_CONTEXT_WORDS = 4
_QUOTED, _REPORTED, _ADDRESSED = 0.1, 0.4, 1.5

_STEM_LENGTHS = range(3, 9)
# Cap on a single document's contribution to a term's count.
_MAX_VOTES = 4
_MAX_BUFFERED_TERMS = 300_000
# Weights before training: intercept, then log count and density for exact and for fuzzy matches.
_PRIOR_WEIGHTS = (-4.0, 1.0, 2.5, 0.5, 1.5)


def _tokenize(text: bytes) -> list[str]:
    return _TOKEN_PATTERN.findall(decoded(text).lower())


def _normalize_leetspeak(word: str) -> str:
    is_plain = word.isalpha() or word.replace("*", "").isdigit()
    return word if is_plain else word.translate(_LEETSPEAK_TABLE)


def _quoted_token_mask(tokens: list[str]) -> np.ndarray:
    """Return a mask of the tokens enclosed by matching quotation marks on the same line."""
    mask = np.zeros(len(tokens), bool)
    quote_start = None
    for i, token in enumerate(tokens):
        if token == "\n":
            quote_start = None
        elif quote_start is None:
            quote_start = i if token in _CLOSING_QUOTES else None
        elif token in _CLOSING_QUOTES[tokens[quote_start]]:
            mask[quote_start:i], quote_start = True, None
    return mask


def _context_weight(tokens: list[str], position: int, is_quoted: bool) -> float:
    window = tokens[max(position - _CONTEXT_WORDS, 0) : position + _CONTEXT_WORDS + 1]
    weight = 1.0 if _REPORTED_SPEECH_WORDS.isdisjoint(window) else _REPORTED
    if is_quoted:
        return weight * _QUOTED
    return weight if _SECOND_PERSON_WORDS.isdisjoint(window) else weight * _ADDRESSED


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. ``ToxicityModel(Lexicon(terms))`` works untrained, on prior weights."""

    lexicon: Lexicon
    harmless: frozenset[str] = field(default_factory=frozenset)
    weights: tuple[float, ...] = _PRIOR_WEIGHTS

    @cached_property
    def _cache(self) -> PretokenCache:
        return PretokenCache(self._closeness, pa.binary(), word_ends=b".,;:?\n")

    def _closeness(self, pretokens: list[bytes]) -> list[bytes]:
        """Encode each pretoken as one byte per token: 0 for no match, else edit distance + 1."""
        token_lists = list(map(_tokenize, pretokens))
        words = list(chain.from_iterable(token_lists))
        edits = self.lexicon.distances(list(map(_normalize_leetspeak, words)))
        # Asterisks in an unmatched word may be emphasis, so retry with the text after them.
        retry_indices = [
            i for i, word in enumerate(words) if "**" in word and edits[i] == NO_MATCH
        ]
        for i in retry_indices:
            words[i] = words[i].rpartition("**")[2]
        edits[retry_indices] = self.lexicon.distances(
            [_normalize_leetspeak(words[i]) for i in retry_indices]
        )
        edits[[i for i in np.flatnonzero(edits > 0) if words[i] in self.harmless]] = (
            NO_MATCH
        )
        data = (edits + 1).astype(np.uint8).tobytes()
        offsets = lengths_to_offsets(item_lengths(token_lists))
        return [data[start:end] for start, end in pairwise(offsets.tolist())]

    def evidence(self, texts: list[bytes]) -> Iterator[tuple[list[float], list[tuple]]]:
        """Yield each text's feature vector and its matches as (word, position, edits, weight)."""
        lowercased = [text.lower() for text in texts]
        for text, match_codes in zip(
            texts, self._cache.joined(lowercased), strict=True
        ):
            matches, weighted_counts = [], [0.0, 0.0]
            if positions := np.flatnonzero(
                np.frombuffer(match_codes, np.uint8)
            ).tolist():
                tokens = _tokenize(text)
                is_quoted = _quoted_token_mask(tokens)
                for i in positions:
                    edits = match_codes[i] - 1
                    weight = _context_weight(tokens, i, is_quoted[i])
                    matches.append((tokens[i], i, edits, weight))
                    weighted_counts[edits > 0] += weight
            features = [1.0]
            for count in weighted_counts:
                density = min(count, count**0.5) * (100 / (len(match_codes) + 4)) ** 0.5
                features += [math.log1p(count), density]
            yield features, matches

    def score(self, texts: list[bytes]) -> list[tuple]:
        features, matches = zip(*self.evidence(texts), strict=True)
        scores = _sigmoid((np.array(features) * self.weights).sum(axis=1))
        return list(zip(scores, matches, strict=True))


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one example per near-duplicate group and label, so its words don't all become terms."""
    texts = examples.select("doc_id", col("data").cast("string").alias("text"))
    groups = find_near_duplicate_groups(texts).join(
        examples.select("doc_id", "toxic"), "doc_id"
    )
    representatives = groups.groupBy("component_id", "toxic").agg(
        F.min("doc_id").alias("doc_id")
    )
    return examples.join(
        broadcast(materialize_rows(representatives.select("doc_id"))),
        "doc_id",
        "left_semi",
    )


def _iter_term_votes(text: bytes) -> Iterator[tuple[str, int]]:
    """Yield each word's frequency in the text, then each stem's number of distinct words."""
    words = Counter(filter(str.isalpha, _tokenize(text)))
    yield from (
        (word, count) for word, count in words.items() if len(word) <= MAX_TERM_LENGTH
    )
    for length in _STEM_LENGTHS:
        words = [word for word in words if len(word) > length]
        yield from Counter([word[:length] + "*" for word in words]).items()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield a partition's partial document counts by term, vote count and label."""
    counts = {False: Counter(), True: Counter()}

    def flush_counts() -> Iterator[list]:
        for is_toxic, counter in counts.items():
            if counter:
                yield [
                    *map(list, zip(*counter, strict=True)),
                    [is_toxic] * len(counter),
                    list(counter.values()),
                ]
                counter.clear()

    for batch in batches:
        for texts, labels in iter_chunks(batch.columns):
            for text, is_toxic in zip(texts, labels, strict=True):
                counts[is_toxic].update(_iter_term_votes(text))
            if sum(map(len, counts.values())) > _MAX_BUFFERED_TERMS:
                yield from flush_counts()
    yield from flush_counts()


def _build_term_stats(examples: DataFrame) -> DataFrame:
    """Aggregate ``toxic_votes``, ``clean_votes``, ``toxic_docs`` and ``clean_docs`` per term."""
    schema = "term string, votes int, toxic boolean, docs long"
    counts = map_partition_batches(examples, _count_terms, schema)
    is_toxic = col("toxic")
    doc_count = col("docs")
    votes = least("votes", lit(_MAX_VOTES)) * doc_count
    return counts.groupBy("term").agg(
        F.sum(when(is_toxic, votes).otherwise(0)).alias("toxic_votes"),
        F.sum(when(~is_toxic, votes).otherwise(0)).alias("clean_votes"),
        F.sum(when(is_toxic, doc_count).otherwise(0)).alias("toxic_docs"),
        F.sum(when(~is_toxic, doc_count).otherwise(0)).alias("clean_docs"),
    )


def _select_toxic_terms(term_stats: DataFrame, max_terms: int) -> list[str]:
    """Select mostly toxic terms by a log-likelihood ratio test, corrected for multiple testing.

    A stem must also appear in several forms per document; otherwise its whole words suffice.
    """
    totals = term_stats.agg(F.sum("toxic_votes"), F.sum("clean_votes"), F.count("*"))
    toxic_total, clean_total, term_count = totals.first()
    if not toxic_total or not clean_total:
        return []
    toxic_share = toxic_total / (toxic_total + clean_total)
    toxic_votes = col("toxic_votes")
    clean_votes = col("clean_votes")
    log_likelihood_ratio = sum(
        votes * zeroifnull(log(votes / (toxic_votes + clean_votes) / expected_share))
        for votes, expected_share in (
            (toxic_votes, toxic_share),
            (clean_votes, 1 - toxic_share),
        )
    )
    toxic_terms = term_stats.filter(
        (col("toxic_docs") >= 2)
        & (clean_votes <= toxic_votes * (1 - toxic_share) / 2)
        & (log_likelihood_ratio >= np.log(term_count))
        & (~col("term").endswith("*") | (toxic_votes >= 1.5 * col("toxic_docs")))
    )
    return [
        row["term"]
        for row in toxic_terms.orderBy(log_likelihood_ratio.desc(), "term").take(
            max_terms
        )
    ]


def _build_allowlist(
    term_stats: DataFrame, lexicon: Lexicon, max_words: int
) -> dict[str, int]:
    """Map the most common benign words that fuzzy-match a term to their clean document counts."""
    lexicon_bc = term_stats.sparkSession.sparkContext.broadcast(lexicon)
    distance_udf = make_text_udf(
        lambda words: lexicon_bc.value.distances(list(map(decoded, words))), "long"
    )
    benign_words = term_stats.filter(
        "clean_votes >= toxic_votes / 2 AND NOT endswith(term, '*')"
    )
    fuzzy_matches = benign_words.withColumn(
        "edits", distance_udf(utf8_bytes("term"))
    ).filter("edits > 0")
    ranked_words = fuzzy_matches.select("term", "clean_docs").orderBy(
        desc("clean_docs"), "term"
    )
    return dict(ranked_words.take(max_words))


def _fit_weights(examples: DataFrame, model: ToxicityModel) -> tuple[float, ...]:
    """Fit logistic regression on the examples, with L2 regularization towards the prior weights."""
    model_bc = examples.sparkSession.sparkContext.broadcast(model)
    features_udf = make_text_udf(
        lambda texts: [features for features, _ in model_bc.value.evidence(texts)],
        "array<double>",
    )
    rows = examples.select(
        array_append(features_udf("data"), col("toxic").cast("double"))
    ).toArrow()
    prior = weights = np.array(_PRIOR_WEIGHTS)
    training_data = np.array(sorted(rows[0].to_pylist())).reshape(-1, len(prior) + 1)
    features = training_data[:, :-1]
    labels = training_data[:, -1]

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        deviation = weights - prior
        return (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + deviation @ deviation / 2

    for _ in range(30):
        probs = _sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, features.T @ (probs - labels) + weights - prior)
        weights = min((weights - step / 2**halvings for halvings in range(8)), key=loss)
    return tuple(weights.tolist())


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    known_terms: Iterable[str] = (),
    max_examples: int = 30_000,
    max_terms: int = 5_000,
    max_allowlist_words: int = 200_000,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Samples up to ``max_examples`` labelled ids by hash, keeps one text per id and removes
    near-duplicates. Ids with conflicting labels count as toxic; label rows with nulls are ignored.
    The lexicon always includes ``known_terms``. Learning more requires examples of both classes.
    """
    sampled_labels = materialize_rows(
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", utf8_bytes().alias("data")).join(
        broadcast(sampled_labels), "doc_id"
    )
    unique_docs = materialize_rows(first_per_key(labelled_docs, ["doc_id"], ["data"]))
    examples = _deduplicate_examples(unique_docs).select("data", "toxic")
    term_stats = materialize_rows(_build_term_stats(examples))
    lexicon = Lexicon(
        [*map(str.lower, known_terms), *_select_toxic_terms(term_stats, max_terms)]
    )
    allowlist = _build_allowlist(term_stats, lexicon, max_allowlist_words)
    # Avoid leakage: new texts contain unseen benign words, so no example may allowlist its own.
    training_allowlist = frozenset(
        word for word, clean_docs in allowlist.items() if clean_docs > 1
    )
    weights = _fit_weights(examples, ToxicityModel(lexicon, training_allowlist))
    return ToxicityModel(lexicon, frozenset(allowlist), weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and its lexicon ``matches``, using only the text.

    Each match holds the ``word``, its token ``position``, its edit distance (``edits``) and its
    context ``weight``. Null and empty texts score the same as any text with no matches.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(replace(model))
    match_type = "struct<word: string, position: int, edits: int, weight: double>"
    score_udf = make_text_udf(
        lambda texts: model_bc.value.score(texts),
        f"score double, matches array<{match_type}>",
    )
    return with_struct_fields(docs, score_udf(utf8_bytes()))
