"""Logistic regression with the fitted model stored as a plain table of weights."""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    from_json,
    inline,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from tillhouse.session import create_literal_df
from tillhouse.workspace import checkpoint

# Feature hashing covers every categorical value while keeping the model small.
HASH_BUCKETS_PER_FEATURE = 1 << 13

_WEIGHTS_SCHEMA = "feature string, slot int, weight double"


class Term(NamedTuple):
    """A numeric feature, a categorical hash bucket (``slot``), or the intercept (both None)."""

    feature: str | None = None
    slot: int | None = None


def _round_numeric_feature(name: str) -> Column:
    """Round a log-scaled feature to one decimal, enough for training and scoring. Null is 0."""
    return zeroifnull(F.round(col(name).cast("double"), 1))


def _hash_feature(name: str) -> Column:
    return pmod(xxhash64(name), lit(HASH_BUCKETS_PER_FEATURE)).cast("int")


def _array_literal(values: list, element_type: str) -> Column:
    """Build a large array from one literal; ``lit`` would create an expression per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def _one_hot_encode(
    df: DataFrame, categorical_cols: list[str]
) -> tuple[DataFrame, list[Term]]:
    """Add a one-hot vector ``<name>_is`` per categorical column, and list each element's term."""
    if not categorical_cols:
        return df, []
    index_cols, vector_cols = (
        [f"{name}_{suffix}" for name in categorical_cols] for suffix in ("place", "is")
    )
    # The indexer reserves the last index for unseen buckets, which is the one the encoder drops.
    indexer = StringIndexer(
        inputCols=categorical_cols,
        outputCols=index_cols,
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    ).fit(df)
    indexed = indexer.transform(df)
    encoded = (
        OneHotEncoder(inputCols=index_cols, outputCols=vector_cols)
        .fit(indexed)
        .transform(indexed)
    )
    seen_buckets = zip(categorical_cols, indexer.labelsArray, strict=True)
    return encoded, [
        Term(name, int(bucket)) for name, buckets in seen_buckets for bucket in buckets
    ]


@dataclass(frozen=True)
class LogisticModel:
    """Logistic model scored as a column expression, so it works on streams and needs no shuffle."""

    weights: dict[Term, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str] = (),
    ) -> Self:
        """Fit the boolean ``label`` on log-scaled numeric and categorical features, all nullable.

        Identical examples are aggregated into weighted rows, so the input is read once and the
        solver iterates over a table whose size quickly plateaus as the input grows.
        """
        # One null-feature example per class keeps the fit defined when a class is rare or missing.
        placeholders = create_literal_df(
            examples.sparkSession, [(False,), (True,)], "label boolean"
        )
        features = [_round_numeric_feature(name).alias(name) for name in numeric_cols]
        features += [_hash_feature(name).alias(name) for name in categorical_cols]
        padded_examples = examples.unionByName(placeholders, allowMissingColumns=True)
        weighted_examples = checkpoint(
            padded_examples.groupBy(col("label").cast("int"), *features).count()
        )

        encoded, categorical_terms = _one_hot_encode(
            weighted_examples, list(categorical_cols)
        )
        input_cols = [*numeric_cols, *(f"{name}_is" for name in categorical_cols)]
        training_data = VectorAssembler(
            inputCols=input_cols, outputCol="features"
        ).transform(encoded)
        model = LogisticRegression(weightCol="count", regParam=0.005, tol=1e-4).fit(
            training_data
        )
        terms = [*map(Term, numeric_cols), *categorical_terms]
        weights = zip(terms, model.coefficients.toArray().tolist(), strict=True)
        return cls({Term(): model.intercept, **dict(weights)})

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        rows = (
            spark.read.schema(_WEIGHTS_SCHEMA).json(folder, mode="FAILFAST").collect()
        )
        return cls({Term(row.feature, row.slot): row.weight for row in rows})

    def save(self, spark: SparkSession, folder: str) -> None:
        rows = [
            term._asdict() | {"weight": weight} for term, weight in self.weights.items()
        ]
        exploded_rows = inline(_array_literal(rows, f"struct<{_WEIGHTS_SCHEMA}>"))
        spark.range(1, numPartitions=1).select(exploded_rows).write.json(folder)

    def probability(self) -> Column:
        log_odds = lit(0.0)
        bucket_weights = defaultdict(lambda: [0.0] * HASH_BUCKETS_PER_FEATURE)
        for (feature, bucket), weight in self.weights.items():
            if bucket is not None:
                bucket_weights[feature][bucket] = weight
            else:
                log_odds += (
                    weight
                    if feature is None
                    else _round_numeric_feature(feature) * weight
                )
        for feature, weights in bucket_weights.items():
            log_odds += _array_literal(weights, "double")[_hash_feature(feature)]
        # Round off floating-point noise caused by the order in which tasks summed the gradient.
        return F.round(1 / (1 + exp(-log_odds)), 6)
