"""Maintenance for a warehouse with hourly loads: integrity audits and small-file compaction."""

import math
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    regexp_extract,
    struct,
    zeroifnull,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.star import (
    DIM_AGENT,
    DIM_BRANCH,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SALES,
    FACT_SALES,
    StarTable,
)
from tillhouse.plans.warehouse import SALE_LAYOUT, SALE_MONTH, SALE_TABLES, Warehouse
from tillhouse.session import run_concurrently

_BUCKET_ID_PATTERN = r"_([0-9]+)\."

# Maps each table to the (table, foreign key column) pair that references its key.
_REFERENCING_KEYS = {
    FACT_SALES: (DIM_SALES, "transaction_id"),
    DIM_SALES: (FACT_SALES, "transaction_id"),
    DIM_PRODUCT: (FACT_SALES, "product_id"),
    DIM_CUSTOMER: (FACT_SALES, "customer_id"),
    DIM_BRANCH: (FACT_SALES, "branch_id"),
    DIM_AGENT: (FACT_SALES, "sales_agent_id"),
}


def audit_key_integrity(warehouse: Warehouse) -> DataFrame:
    """Count the stored, duplicate, referenced-but-missing and unreferenced keys in each table.

    Duplicate keys indicate concurrent loads. Keys missing from ``fact_sales`` indicate a failed
    load that was not retried. Missing branches and agents indicate gaps in the source feeds.
    """

    def audit_table(
        table: StarTable, referencing_table: StarTable, foreign_key: str
    ) -> DataFrame:
        stored_keys_df = warehouse.read(table).select(table.key, lit(1).alias("copies"))
        referenced_keys_df = (
            warehouse.read(referencing_table).select(foreign_key, lit(0)).dropna()
        )
        return (
            stored_keys_df.union(referenced_keys_df)
            .groupBy(table.key)
            .agg(
                F.sum("copies").alias("copies"), (F.min("copies") == 0).alias("is_used")
            )
            .agg(
                lit(table.name).alias("table_name"),
                count_if(col("copies") > 0).alias("stored_keys"),
                count_if(col("copies") > 1).alias("repeated_keys"),
                count_if(col("copies") == 0).alias("missing_keys"),
                count_if(~col("is_used")).alias("unused_keys"),
            )
        )

    return reduce(
        DataFrame.union,
        (
            audit_table(table, *reference)
            for table, reference in _REFERENCING_KEYS.items()
        ),
    )


def audit_join_cardinality(warehouse: Warehouse) -> DataFrame:
    """Report row counts, unmatched facts and fan-out for the daily report's tables and their join.

    A fact row is lost if it has no match in a relation, and multiplied if it has several. Per-key
    match counts are multiplied to size the join without materializing it, as it may be very large.
    """
    foreign_keys = {
        table: _REFERENCING_KEYS[table][1]
        for table in (DIM_SALES, DIM_PRODUCT, DIM_AGENT)
    }
    fact_df = warehouse.database.read(FACT_SALES.name).select(*foreign_keys.values())
    row_count_dfs = []
    for table, join_key in foreign_keys.items():
        keys_df = warehouse.database.read(table.name).select(
            col(table.key).alias(join_key)
        )
        key_counts_df = (
            keys_df.dropna().groupBy(join_key).agg(F.count("*").alias(table.name))
        )
        fact_df = lookup_join(fact_df, key_counts_df, [join_key], "left").drop(join_key)
        row_count_dfs.append(keys_df.agg(lit(table.name), F.count("*"), lit(0), lit(0)))

    def build_stats_struct(
        relation: str, match_count: Column, row_count: Column
    ) -> Column:
        return struct(
            lit(relation).alias("relation"),
            zeroifnull(F.sum(row_count)).alias("row_count"),
            count_if(match_count == 0).alias("facts_lost"),
            count_if(match_count > 1).alias("facts_multiplied"),
        )

    match_counts = {table.name: zeroifnull(table.name) for table in foreign_keys}
    stats_structs = [
        build_stats_struct(FACT_SALES.name, lit(1), lit(1)),
        *[
            build_stats_struct(name, count, lit(0))
            for name, count in match_counts.items()
        ],
        build_stats_struct(
            "star_join",
            math.prod(match_counts.values()),
            math.prod(match_counts.values()),
        ),
    ]
    fact_stats_df = fact_df.agg(array(*stats_structs).alias("all")).select(
        inline("all")
    )
    sum_exprs = [F.sum(name).alias(name) for name in fact_stats_df.columns[1:]]
    return (
        reduce(DataFrame.union, row_count_dfs, fact_stats_df)
        .groupBy("relation")
        .agg(*sum_exprs)
    )


def get_sales_file_stats(warehouse: Warehouse) -> DataFrame:
    """Return the row count and maximum files per bucket for each month of both sales tables.

    Sales without a date belong to the null month partition.
    """

    def get_partition_stats(table: StarTable) -> DataFrame:
        return (
            warehouse.database.read(table.name)
            .groupBy(SALE_MONTH, "_metadata.file_name")
            .count()
            .groupBy(SALE_MONTH, regexp_extract("file_name", _BUCKET_ID_PATTERN, 1))
            .agg(F.sum("count").alias("rows"), F.count("*").alias("files"))
            .groupBy(lit(table.name).alias("table_name"), SALE_MONTH)
            .agg(
                F.sum("rows").alias("row_count"),
                F.max("files").alias("files_per_bucket"),
            )
        )

    return reduce(DataFrame.union, map(get_partition_stats, SALE_TABLES))


def compact_sales(
    warehouse: Warehouse, max_files_per_bucket: int = 1
) -> list[tuple[str, date | None]]:
    """Compact month partitions with too many files and return the rewritten (table, month) pairs.

    Every load adds one file per bucket to each partition it writes. Loads must not run during
    compaction. Compaction is skipped if either sales table lacks month partitions.
    """
    if any(
        SALE_MONTH not in warehouse.database.read(table.name).columns
        for table in SALE_TABLES
    ):
        return []
    fragmented_df = get_sales_file_stats(warehouse).filter(
        col("files_per_bucket") > max_files_per_bucket
    )
    compact_partition = warehouse.database.compact_partition
    compaction_actions = {
        (table, month): partial(
            compact_partition, table, SALE_LAYOUT, month and month.isoformat()
        )
        for table, month, *_ in fragmented_df.orderBy(
            "table_name", SALE_MONTH
        ).collect()
    }
    return list(run_concurrently(warehouse.spark, compaction_actions))
