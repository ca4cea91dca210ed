"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using Spark built-ins.

If a source's target is 2.4 times its size, every document gets two guaranteed copies. The remaining
0.4 is sampled without replacement: documents are ranked by their random odds divided by their
inclusion odds, and the lowest are selected. Targets measure amounts of text, so the sample size
uses the same unit. The cutoff is the document that brings the total closest to the target.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.frames import pack_rows, materialize_rows, unpack_rows
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import with_preceding_aggregates, with_row_number

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

_RANDOM_BITS = 52


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name. The key None matches the null source."""
    weight_exprs = [
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*weight_exprs, lit(default_weight))
    )


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_number(sources, [], [asc_nulls_last("source")], "rank")
        weight = lit([float(weight) for weight in weights])[
            (col("rank") - 1) % len(weights)
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def with_source_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add a ``target`` column computed from each source's ``source_size`` and ``weight``.

    Allocates ``share`` of the total size in proportion to weight. Each target is capped at
    ``max_copies`` times the source size, and the excess is redistributed (water-filling). Sources
    saturate in order of capacity per weight, so the allocation per unit of weight is the maximum
    of remaining size divided by remaining weight over all prefixes of that order.
    """
    weight = greatest(col("weight").cast("double"), lit(0.0))
    capacity = col("source_size") * float(max_copies)
    sources = materialize_rows(
        sources.withColumns({"weight": weight, "capacity": capacity})
    )
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    running_totals = with_preceding_aggregates(
        sources.filter("weight > 0"),
        [],
        [col("capacity") / col("weight"), "source"],
        sums={"filled": "capacity", "served": "weight"},
    )
    remaining_weight = greatest((total_weight or 0.0) - col("served"), "weight")
    remaining_size = share * (total_size or 0) - col("filled")
    size_per_weight = running_totals.agg(
        F.max(remaining_size / remaining_weight)
    ).first()[0]
    target = least("capacity", col("weight") * (size_per_weight or 0.0))
    return sources.withColumn("target", target).drop("capacity", "weight")


def _pareto_rank() -> Column:
    """Build a sort key of random odds over inclusion odds. Inclusion probability 1 sorts first."""
    inclusion_prob = least(col("importance") * col("chance_per_importance"), lit(1.0))
    odds = col("draw") / (1 - col("draw"))
    rank = coalesce(
        try_divide(odds * (1 - inclusion_prob), inclusion_prob), lit(float("inf"))
    )
    return struct(rank.alias("rank"), "draw", "serial")


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    size: Column,
    *,
    importance: Callable[[Column], Column] = log1p,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add per-document ``size`` and ``copies``, and per-source ``source_size`` and ``target``.

    A document's probability of being sampled for one extra copy is proportional to ``importance``,
    an expression over its size or any of its other columns. The default favors full texts over
    stubs. Each source's output differs from its target by at most half its largest document.

    The null source is treated as a regular source. Null or negative sizes, weights and importances
    count as 0, and zero-importance documents are sampled last. Random draws depend only on the seed
    and the document's ID, source and size, so reruns are reproducible; read order breaks ties.
    Document text is not shuffled unless there are too many sources for Spark to broadcast.
    """
    size = greatest(size.cast("long"), lit(0))
    random_bits = xxhash64(lit(seed), "row.doc_id", "source", "size")
    draw = (shiftrightunsigned(random_bits, 64 - _RANDOM_BITS) + 0.5) / 2**_RANDOM_BITS
    packed_docs = pack_rows(
        docs,
        "source",
        size.alias("size"),
        greatest(importance(size).cast("double"), lit(0.0)).alias("importance"),
        monotonically_increasing_id().alias("serial"),
    ).withColumn("draw", draw)
    doc_stats = materialize_rows(packed_docs.drop("row"))

    # Sum as decimal so the result does not depend on task completion order.
    weighted_size = (col("importance") * col("size")).cast("decimal(38, 9)")
    sources = doc_stats.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.sum(weighted_size).cast("double").alias("mass"),
    )
    guaranteed_copies = zeroifnull(floor(try_divide("target", "source_size")))
    sampling_plans = materialize_rows(
        with_source_targets(weighting(sources), share, max_copies)
        .withColumn("certain", guaranteed_copies)
        .withColumn("wanted", col("target") - col("certain") * col("source_size"))
        .withColumn("chance_per_importance", zeroifnull(try_divide("wanted", "mass")))
    )

    ranked = lookup_join(
        doc_stats, sampling_plans.filter("wanted > 0"), ["source"]
    ).select("source", "size", "wanted", _pareto_rank().alias("rank"))
    is_sampled = expr("before + size / 2 < wanted")
    cutoffs = (
        with_preceding_aggregates(ranked, ["source"], ["rank"], sums={"before": "size"})
        .groupBy("source")
        .agg(
            F.max(when(is_sampled, col("rank"))).alias("last"),
            F.min(when(~is_sampled, col("rank"))).alias("next"),
        )
    )
    joined = lookup_join(
        packed_docs,
        materialize_rows(lookup_join(sampling_plans, cutoffs, ["source"], "left")),
        ["source"],
    )
    # Serial numbers depend on how input files are partitioned, so use them only to break ties.
    cutoff_serial = expr("if(last.draw = next.draw, last.serial, serial)")
    extra_copy = when(
        _pareto_rank() <= col("last").withField("serial", cutoff_serial), 1
    ).otherwise(0)
    output_columns = {name: col(name) for name in ("size", "source_size", "target")}
    return unpack_rows(
        joined, output_columns | {"copies": (col("certain") + extra_copy).cast("int")}
    )


def replicate_rows(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times to produce the mixed dataset."""
    return pack_rows(df, explode(array_repeat(lit(0), col("copies")))).select("row.*")
