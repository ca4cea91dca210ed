"""Customer analytics: RFM scores, retention, spend history, linked accounts and distinct counts."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    floor,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    months_between,
    row_number,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from tillhouse.feeds import COLUMN_NAME_CORRECTIONS
from tillhouse.functions.money import gross
from tillhouse.functions.parsing import normalize_text
from tillhouse.functions.sketches import distinct_sketch
from tillhouse.functions.times import (
    MICROSECOND,
    is_before,
    shift_timestamp,
    utc_day,
    utc_month,
)
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import rank_distinct_values, with_preceding_aggregates
from tillhouse.workspace import checkpoint, materialize_and_count

TRAILING_PERIOD = timedelta(days=30)


def compute_rfm_scores(
    sales: DataFrame, as_of: date, num_buckets: int = 5
) -> DataFrame:
    """Score customers from 1 to ``num_buckets`` on recency, frequency and spend before ``as_of``.

    Scores are based on the fraction of customers ranked strictly lower, so ties get the same score.
    Only each bucket's lower bound is collected to the driver; customers are scored against those.
    """
    customers = checkpoint(
        sales.dropna(subset="customer_id")
        .filter(is_before("transaction_date", as_of))
        .withColumn("day", utc_day("transaction_date"))
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("day")).alias("recency_days"),
            count_distinct("day").alias("purchase_days"),
            F.sum(gross()).alias("gross"),
        )
    )
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("purchase_days"),
        "spend_score": col("gross"),
    }
    metric_values = customers.withColumns(metrics).unpivot(
        [], list(metrics), "name", "merit"
    )
    bucket = floor(col("below") * num_buckets / customers.count()).cast("int") + 1
    bounds = (
        rank_distinct_values(metric_values, ["name"], "merit")
        .groupBy("name", bucket.alias("level"))
        .agg(F.min("merit").alias("lowest"))
        .collect()
    )

    def score_metric(name: str) -> Column:
        candidates = [
            when(metrics[name] >= b.lowest, b.level) for b in bounds if b.name == name
        ]
        return array_max(array(lit(1), *candidates))

    scored = customers.withColumns({name: score_metric(name) for name in metrics})
    return scored.withColumn("gross", col("gross").cast("double"))


def compute_cohort_retention(sales: DataFrame, since: date) -> DataFrame:
    """Compute monthly retention, with cohorts defined by first purchase on or after ``since``."""
    active_months = (
        sales.dropna(subset="customer_id")
        .filter(~is_before("transaction_date", since))
        .select("customer_id", utc_month("transaction_date").alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_after = (
        months_between("month", "cohort_month").cast("int").alias("months_after")
    )
    cohort_window = Window.partitionBy("cohort_month")
    return (
        active_months.groupBy("cohort_month", months_after)
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", F.max("active_customers").over(cohort_window))
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def compute_spend_history(sales: DataFrame, skew_threshold: int = 100_000) -> DataFrame:
    """Return each sale's per-customer sequence number, lifetime gross and trailing 30-day gross.

    Most customers fit in a single window partition. Hot keys with at least ``skew_threshold``
    sales, such as the walk-in account, use a costlier plan that splits each key across tasks.
    """
    line_items = checkpoint(
        sales.dropna(subset=["customer_id", "transaction_date"]).select(
            "transaction_id", "customer_id", "transaction_date", gross().alias("gross")
        )
    )
    counts = line_items.groupBy("customer_id").count()
    hot_keys, hot_key_count = materialize_and_count(
        counts.filter(col("count") >= skew_threshold)
    )
    history = _history_by_window(
        lookup_join(line_items, hot_keys, ["customer_id"], "left_anti")
    )
    if hot_key_count:
        skewed_line_items = lookup_join(
            line_items, hot_keys, ["customer_id"], "left_semi"
        )
        history = history.unionByName(_history_by_running_totals(skewed_line_items))
    amount_cols = ("gross_to_date", "gross_prior_30_days")
    return history.withColumns({name: col(name).cast("double") for name in amount_cols})


def _history_by_window(line_items: DataFrame) -> DataFrame:
    customer_window = Window.partitionBy("customer_id")
    ordered_window = customer_window.orderBy("micros", "transaction_id")

    def sum_gross_older_than(age: timedelta) -> Column:
        end = -(age // MICROSECOND) - 1
        window = customer_window.orderBy("micros").rangeBetween(
            Window.unboundedPreceding, end
        )
        return zeroifnull(F.sum("gross").over(window))

    trailing_gross = sum_gross_older_than(timedelta()) - sum_gross_older_than(
        TRAILING_PERIOD
    )
    return line_items.withColumn("micros", unix_micros("transaction_date")).select(
        "transaction_id",
        "customer_id",
        row_number().over(ordered_window).cast("bigint").alias("sale_no"),
        F.sum("gross").over(ordered_window).alias("gross_to_date"),
        trailing_gross.alias("gross_prior_30_days"),
        lag("transaction_date").over(ordered_window).alias("previous_sale_at"),
    )


def _history_by_running_totals(line_items: DataFrame) -> DataFrame:
    """Compute spend history using only running aggregates, which can span partitions.

    Each sale is added to the trailing total just after its own timestamp, and subtracted just
    after 30 days have elapsed.
    """

    def make_entry(ts: Column, sale_flag: int, delta: Column) -> Column:
        return struct(
            ts.alias("at"), lit(sale_flag).alias("sale"), delta.alias("trailing")
        )

    sale_ts = col("transaction_date")
    amount = col("gross")
    is_sale = col("sale") == 1
    entries = array(
        make_entry(sale_ts, 1, lit(None)),
        make_entry(sale_ts, 0, amount),
        make_entry(shift_timestamp(sale_ts, TRAILING_PERIOD), 0, -amount),
    )
    deltas = line_items.select(
        "transaction_id", "customer_id", "gross", inline(entries)
    )
    running_totals = with_preceding_aggregates(
        deltas.withColumns(
            {"gross": when(is_sale, amount), "sold": when(is_sale, deltas.at)}
        ),
        ["customer_id"],
        ["at", desc("sale"), "transaction_id"],
        sums={
            "sales_before": "sale",
            "gross_before": "gross",
            "gross_prior_30_days": "trailing",
        },
        maxima={"previous_sale_at": "sold"},
    )
    return running_totals.filter(is_sale).select(
        "transaction_id",
        "customer_id",
        (col("sales_before") + 1).alias("sale_no"),
        (col("gross_before") + amount).alias("gross_to_date"),
        "gross_prior_30_days",
        "previous_sale_at",
    )


def group_linked_accounts(transactions: DataFrame) -> DataFrame:
    """Group customers into connected components by shared email or shipping address.

    Customers sharing a value are linked to the lowest customer ID among them rather than pairwise,
    so a pickup point used by thousands of customers adds thousands of edges instead of millions.
    """
    contacts = checkpoint(
        transactions.withColumnsRenamed(COLUMN_NAME_CORRECTIONS)
        .dropna(subset="customer_id")
        .select("customer_id", "customer_email", "shipping_address")
        .distinct()
    )
    join_keys = ["kind", "value"]
    identifiers = (
        contacts.unpivot("customer_id", None, *join_keys)
        .withColumn("value", normalize_text("value"))
        .dropna(subset="value")
    )
    shared = (
        identifiers.groupBy(*join_keys)
        .agg(
            F.min("customer_id").alias("target"), F.max("customer_id").alias("highest")
        )
        .filter(col("target") < col("highest"))
    )
    edges = lookup_join(
        identifiers.withColumnRenamed("customer_id", "source"), shared, join_keys
    )
    members = connected_components(edges).toDF("customer_id", "group_id")
    sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    customers = contacts.select("customer_id").distinct()
    return customers.join(
        lookup_join(members, sizes, ["group_id"]), "customer_id", "left"
    ).select(
        "customer_id",
        coalesce("group_id", "customer_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def estimate_distinct_customers(transactions: DataFrame) -> DataFrame:
    """Estimate distinct customers per branch and month, with subtotals and a grand total.

    Totals merge the per-group HyperLogLog sketches, which avoids double counting and a second scan.
    """
    sketches = (
        transactions.dropna(subset=["customer_id", "branch_id", "transaction_date"])
        .groupBy("branch_id", utc_month("transaction_date").alias("sale_month"))
        .agg(distinct_sketch("customer_id").alias("sketch"))
    )
    customer_count = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.cube("branch_id", "sale_month").agg(
        customer_count.alias("customers")
    )
