"""Language identification with one character language model per language.

Spark counts the n-grams of all labelled documents. Each text is assigned the language whose model
gives the lowest cross-entropy, in bits per character. It is rejected if even that value exceeds the
model's rejection threshold. Thresholds are calibrated on held-out documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count_if,
    inline,
    lit,
    median,
    percentile,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from tillhouse.llm.frames import (
    pack_rows,
    materialize_rows,
    unpack_rows,
    utf8_bytes,
    with_struct_fields,
)
from tillhouse.llm.kneser_ney import (
    CharacterModel,
    Grams,
    cross_entropies,
    decode_ngrams,
)
from tillhouse.llm.model_tables import ModelTables
from tillhouse.llm.tasks import (
    decoded,
    iter_chunks,
    map_partition_batches,
    make_text_udf,
)

UNDETERMINED = "und"
# Each fold is scored by models trained on the other folds. The final models train on all folds.
_CALIBRATION_FOLDS = 8
# With fewer texts than this, a single outlier can easily skew the percentiles.
_MIN_CALIBRATION_TEXTS = 30
# A text may exceed the threshold by this many standard errors, which are larger for short texts.
_TOLERATED_ERRORS = 4.0
# Extra bits per character assumed for foreign text when there is too little to estimate the gap.
_DEFAULT_ENTROPY_GAP = 6.0
# Mixed-language documents lower the cross-entropy of foreign text, so never reject a text whose
# perplexity is less than twice the baseline.
_LEAST_MARGIN, _LEAST_SPREAD = 1.0, 2.0
# Log-odds, in bits, that a typical text belongs to its language. They fall to 0 at the threshold.
_DEFAULT_ODDS = 8.0
_MAX_PENDING_COUNTS = 500_000
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)

Models = dict[str, CharacterModel] | ModelTables


class Calibration(NamedTuple):
    """A language's baseline cross-entropy, the margin allowed above it, and its spread."""

    usual: float
    margin: float = _LEAST_MARGIN
    spread: float = _LEAST_SPREAD


def _deduplicate_lines(text: bytes) -> str:
    """Drop repeated lines so that boilerplate, such as a menu or footer, counts only once."""
    return decoded(b"\n".join(dict.fromkeys(text.split(b"\n"))))


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, decoded(text)))


def _extract_ngrams(data: list[bytes], order: int) -> Grams:
    return Grams.of(list(map(_deduplicate_lines, data)), order)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and calibrations, both sorted by language name."""

    order: int
    models: Models
    calibrations: dict[str, Calibration]

    def identify(self, data: list[bytes]) -> list[tuple]:
        if isinstance(self.models, ModelTables):
            raise TypeError("models that are kept as tables need identify_languages")
        if not self.models:
            return [(UNDETERMINED, 0.0, None, not _has_letter(text)) for text in data]
        ngrams = _extract_ngrams(data, self.order)
        return self.judge(
            data, cross_entropies(list(self.models.values()), ngrams), ngrams.lengths
        )

    def judge(
        self, data: list[bytes], bits_per_char: ArrayLike, lengths: ArrayLike
    ) -> list[tuple]:
        """Return a prediction for each text from its precomputed per-language cross-entropies."""
        entropies = np.asarray(bits_per_char)
        languages = list(self.calibrations)
        best_idx = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        baseline, margin, spread = np.array(list(self.calibrations.values()))[
            best_idx
        ].T
        std_error = spread / np.sqrt(np.maximum(lengths, 1))
        excess = (min_entropy - baseline) / (margin + _TOLERATED_ERRORS * std_error) - 1
        softmax_prob = 1 / np.exp2(
            (min_entropy[:, None] - entropies) / std_error[:, None]
        ).sum(axis=1)
        scores = softmax_prob / (1 + np.exp2(_DEFAULT_ODDS * excess))
        predictions = zip(
            [languages[i] for i in best_idx],
            scores,
            min_entropy,
            excess > 0,
            strict=True,
        )
        return [
            prediction if has_letter else (UNDETERMINED, 0.0, None, True)
            for prediction, has_letter in zip(
                predictions, map(_has_letter, data), strict=True
            )
        ]


def _sum_counts(counts: list[pa.Table]) -> pa.Table:
    keys = ["lang", "fold", "gram"]
    totals = (
        pa.concat_tables(counts)
        .group_by(keys, use_threads=False)
        .aggregate([("n", "sum")])
    )
    return totals.select([*keys, "n_sum"]).rename_columns([*keys, "n"])


def _count_ngrams(batches: Iterator[pa.RecordBatch], order: int) -> Iterator[list]:
    """Count the n-grams in a partition, flushing partial counts when the buffer grows too large."""
    pending = []
    for batch in batches:
        sorted_batch = batch.sort_by([("lang", "ascending"), ("fold", "ascending")])
        for columns in iter_chunks(sorted_batch.columns):
            for (lang, fold), rows in groupby(
                zip(*columns, strict=True), itemgetter(1, 2)
            ):
                ngrams = Grams.of([_deduplicate_lines(row[0]) for row in rows], order)
                size = len(ngrams.distinct)
                buffers = [None, pa.py_buffer(ngrams.distinct.tobytes())]
                counts = {
                    "lang": pa.repeat(lang, size),
                    "fold": pa.repeat(fold, size),
                    "gram": pa.Array.from_buffers(pa.binary(4 * order), size, buffers),
                    "n": np.bincount(ngrams.sequence),
                }
                pending.append(pa.table(counts))
            if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                pending = [_sum_counts(pending)]
                if len(pending[0]) > _MAX_PENDING_COUNTS // 2:
                    yield from (part.columns for part in pending.pop().to_batches())
    if pending:
        yield from (part.columns for part in _sum_counts(pending).to_batches())


def _fit_models(counts_df: DataFrame, order: int, max_grams: int) -> Models:
    """Fit models on all n-grams, in memory if there are at most ``max_grams``, otherwise as tables."""
    ngrams_df = counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = ngrams_df.limit(max_grams + 1).toArrow()
    if len(table) > max_grams:
        return ModelTables(ngrams_df, order, max_grams)
    models = {}
    for lang in sorted(table["lang"].unique().to_pylist()):
        lang_counts = table.filter(pc.equal(table["lang"], lang))
        models[lang] = CharacterModel(
            decode_ngrams(lang_counts["gram"], order), lang_counts["n"].to_numpy()
        )
    return models


def _cross_validation_scores(
    labelled_df: DataFrame, fold_models: dict[int, Models], order: int
) -> DataFrame:
    """Return each text's ``bits`` per character under every ``model`` trained without its fold."""
    in_memory = {
        fold: models for fold, models in fold_models.items() if isinstance(models, dict)
    }
    broadcast_models = labelled_df.sparkSession.sparkContext.broadcast(in_memory)

    def score_texts(texts: list[bytes], folds: list[int]) -> list[tuple]:
        results = [([], [], 0)] * len(texts)
        for fold in broadcast_models.value.keys() & set(folds):
            models, indices = broadcast_models.value[fold], np.flatnonzero(
                np.equal(folds, fold)
            )
            ngrams = _extract_ngrams([texts[i] for i in indices], order)
            entropies = cross_entropies(list(models.values()), ngrams)
            for i, bits, length in zip(
                indices, entropies.tolist(), ngrams.lengths, strict=True
            ):
                results[i] = (list(models), bits, length)
        return results

    schema = "model array<string>, bits array<double>, length long"
    score_dfs = (
        [
            with_struct_fields(
                labelled_df, make_text_udf(score_texts, schema)("data", "fold")
            )
        ]
        if in_memory
        else []
    )
    for fold in fold_models.keys() - in_memory.keys():
        fold_df = labelled_df.filter(col("fold") == fold)
        fold_scores_df = fold_models[fold].measure(
            fold_df, col("data"), partial(_extract_ngrams, order=order)
        )
        score_dfs.append(
            fold_scores_df.withColumn("model", lit(fold_models[fold].languages))
        )
    combined_df = reduce(lambda acc, df: acc.unionByName(df), score_dfs)
    return combined_df.select("lang", "length", inline(arrays_zip("model", "bits")))


def _calibrate(scores_df: DataFrame, tolerance: float) -> dict[str, Calibration]:
    """Calibrate each model's rejection threshold on held-out in-language and foreign texts.

    A language with few texts uses the pooled spread of all languages. Its baseline is also capped
    at the pooled baseline if its model does not clearly separate in-language from foreign text.
    The entropy gap is never pooled, since a small model assigns foreign text a much lower
    cross-entropy than a large one does.
    """
    # Rounding reduces cardinality enough to compute exact percentiles in bounded memory.
    bits = F.round("bits", 2)
    sqrt_length = F.round(sqrt("length"))
    is_same_lang = col("lang") == col("model")
    summary_df = (
        scores_df.filter("length > 0")
        .groupBy("model")
        .agg(
            count_if(is_same_lang).alias("texts"),
            percentile(when(is_same_lang, bits), [0.5, 0.84]).alias("own"),
            count_if(~is_same_lang).alias("foreign_texts"),
            median(when(~is_same_lang, bits)).alias("foreign"),
            median(when(is_same_lang, sqrt_length)).alias("root"),
        )
    )
    rows = sorted(summary_df.collect())
    model_stats = {
        row.model: (row.own[0], (row.own[1] - row.own[0]) * row.root)
        for row in rows
        if row.texts
    }
    if not model_stats:
        return {}
    weights = [row.texts for row in rows if row.texts]
    pooled_baseline, pooled_spread = np.average(
        list(model_stats.values()), 0, weights
    ).tolist()
    calibrations = {}
    for row in rows:
        baseline, spread = model_stats.get(row.model, (pooled_baseline, pooled_spread))
        has_enough_foreign = row.foreign_texts >= np.clip(
            row.texts, 1, _MIN_CALIBRATION_TEXTS
        )
        if row.texts < _MIN_CALIBRATION_TEXTS:
            spread = pooled_spread
            if (
                has_enough_foreign
                and tolerance * (row.foreign - baseline) < _LEAST_MARGIN
            ):
                baseline = min(baseline, pooled_baseline)
        gap = row.foreign - baseline if has_enough_foreign else _DEFAULT_ENTROPY_GAP
        margin = max(tolerance * gap, _LEAST_MARGIN)
        calibrations[row.model] = Calibration(
            baseline, margin, max(spread, _LEAST_SPREAD)
        )
    return calibrations


def train_language_identifier(
    docs: DataFrame,
    *,
    order: int = 4,
    max_grams: int = 1_000_000,
    tolerance: float = 0.6,
) -> LanguageIdentifier:
    """Train a language identifier on the full ``text`` of every document with a ``lang`` label.

    Models with up to ``max_grams`` n-grams are broadcast and larger ones are stored as tables, with
    identical results. ``tolerance`` sets the rejection threshold between the median cross-entropy
    of in-language texts (0) and that of other languages' texts (1). Every language gets a
    threshold, unless no language has texts in at least two folds, which prevents calibration.
    """
    fold = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS))
    labelled_df = docs.dropna(subset=["lang", "text"]).select(
        utf8_bytes().alias("data"), "lang", fold.alias("fold")
    )
    counts_df = materialize_rows(
        map_partition_batches(
            labelled_df,
            partial(_count_ngrams, order=order),
            "lang string, fold long, gram binary, n long",
        )
        .groupBy("lang", "fold", "gram")
        .agg(F.sum("n").alias("n"))
    )
    models = _fit_models(counts_df, order, max_grams)
    languages = models.languages if isinstance(models, ModelTables) else list(models)
    calibrations = dict.fromkeys(languages, Calibration(usual=np.inf))
    folds = [row.fold for row in counts_df.select("fold").distinct().collect()]
    if len(folds) > 1:
        fold_models = {
            held_out: _fit_models(
                counts_df.filter(col("fold") != held_out), order, max_grams
            )
            for held_out in folds
        }
        calibrations |= _calibrate(
            _cross_validation_scores(labelled_df, fold_models, order), tolerance
        )
    return LanguageIdentifier(order, models, calibrations)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected``, based only on the text.

    The score ranges from 0 to 1 and decreases as the best cross-entropy approaches that of other
    languages or the rejection threshold. A rejected text is still assigned the closest language,
    with ties broken by name. Texts that are null or have no letters are labelled ``und``, scored 0
    and rejected. An identifier with no trained languages labels every text ``und`` and rejects
    only those that are null or have no letters.
    """
    if isinstance(identifier.models, ModelTables):
        data = utf8_bytes("doc.text")
        extract_ngrams = partial(_extract_ngrams, order=identifier.order)
        scores_df = identifier.models.measure(
            pack_rows(docs).toDF("doc"), data, extract_ngrams
        )
        prediction = make_text_udf(
            replace(identifier, models={}).judge, _PREDICTION_SCHEMA
        )(data, "bits", "length")
        predictions_df = scores_df.select(
            col("doc").alias("row"), prediction.alias("verdict")
        )
        field_names = predictions_df.schema["verdict"].dataType.names
        return unpack_rows(
            predictions_df, {name: col("verdict")[name] for name in field_names}
        )
    broadcast_identifier = docs.sparkSession.sparkContext.broadcast(identifier)
    identify_udf = make_text_udf(
        lambda texts: broadcast_identifier.value.identify(texts), _PREDICTION_SCHEMA
    )
    return with_struct_fields(docs, identify_udf(utf8_bytes()))
