"""Validate and deduplicate a conformed feed into one accepted row per key and rejected rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    isnull,
    lit,
    when,
    xxhash64,
)

from tillhouse.feeds import LINEAGE_COLUMNS, Feed
from tillhouse.functions.rows import evaluate_once
from tillhouse.operators.conform import MALFORMED_IDS
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.keys import first_per_key, top_n_per_key
from tillhouse.workspace import checkpoint_with_metrics

LOAD_DATE_ORDER = ("load_date",)
HOT_KEY_THRESHOLD = 100


def is_loadable(feed: Feed) -> Column:
    """Return a predicate matching conformed rows with a non-null key and no malformed IDs."""
    return expr(f"{feed.key} IS NOT NULL AND {MALFORMED_IDS} IS NULL")


def _get_dedup_order(feed: Feed, conformed_df: DataFrame) -> list[str]:
    """Return a sort order over all non-key columns, so deduplication is independent of partitioning."""
    tiebreakers = set(conformed_df.columns) - {feed.key, *LOAD_DATE_ORDER}
    return [
        *LOAD_DATE_ORDER,
        *(name for name in feed.landed_columns if name in tiebreakers),
    ]


def get_accepted_rows(feed: Feed, conformed_df: DataFrame) -> DataFrame:
    """Return the first valid row per key, ordered by load date and then by the feed's columns."""
    valid_df = conformed_df.filter(is_loadable(feed)).drop(MALFORMED_IDS)
    return first_per_key(valid_df, [feed.key], _get_dedup_order(feed, conformed_df))


class ValidatedFeed:
    """A feed split into ``accepted`` and rejected rows with a single scan and shuffle.

    The first valid row per key is accepted, ordered by load date and then by the remaining columns.
    Only the first ``HOT_KEY_THRESHOLD`` rows per key are shuffled, which limits skew when a till
    repeats one ID. If a key reaches that threshold, a second scan fetches all its rejected rows.

    The input may contain several loads, identified and ordered by the ``delivery`` columns. Each
    load then has its own deduplicated rows (``winners``) and rejected rows, and the deduplicated
    row from each key's earliest load is accepted.
    """

    def __init__(
        self, feed: Feed, conformed_df: DataFrame, delivery: Sequence[str] = ()
    ):
        self.feed = feed
        self.conformed = conformed_df
        self.arrival = (*delivery, *LOAD_DATE_ORDER)
        self._delivery = list(delivery)
        # Invalid rows need no ranking against other rows, so salt them with a hash of their content.
        salt = evaluate_once(when(~is_loadable(feed), xxhash64("*")))
        self._group = [feed.key, *delivery, "_apart"]
        self._grouped = conformed_df.withColumn("_apart", salt)

        order_by = _get_dedup_order(feed, conformed_df)
        ranked_df = top_n_per_key(
            self._grouped, self._group, order_by, HOT_KEY_THRESHOLD, "_place"
        )
        counted_df = ranked_df.withColumn(
            "_rivals", F.max("_place").over(Window.partitionBy(*self._group))
        )
        self._ranked, metrics = checkpoint_with_metrics(
            counted_df,
            most_rivals="max(_place)",
            winners="count_if(_place = 1 AND _apart IS NULL)",
            keyless=f"count_if({feed.key} IS NULL AND _place = 1)",
            lowest=f"min({feed.key})",
            highest=f"max({feed.key})",
            first_load="min(unix_date(load_date))",
        )
        self._has_crowded_keys = metrics["most_rivals"] == HOT_KEY_THRESHOLD
        self.keyless_rows = metrics["keyless"]
        self.winner_count = metrics["winners"]
        # Range predicates covering the batch, used for file skipping when scanning existing rows.
        self.key_range = col(feed.key).between(metrics["lowest"], metrics["highest"])
        min_load_date = date_from_unix_date(lit(metrics["first_load"]))
        self.load_range = (col("load_date") >= min_load_date) | isnull("load_date")
        deduped_df = self._winners().drop(MALFORMED_IDS, "_apart", "_place", "_rivals")
        self.winners = deduped_df
        self.accepted = (
            first_per_key(deduped_df, [feed.key], delivery) if delivery else deduped_df
        )

    def rejected(self) -> DataFrame:
        """Return the distinct rejected rows, each with a ``reason``.

        ``bad_id``: an ID is malformed. ``null_key``: the key is null. ``conflict``: the content
        differs from the key's accepted row. ``resent``: only the lineage columns differ from it.
        """
        key = self.feed.key
        columns = [*self.feed.landed_columns, MALFORMED_IDS]
        join_keys = [key, *self._delivery]
        projection = [*columns, *self._delivery]
        candidates_df = self._ranked.filter(
            "_place > 1 OR _apart IS NOT NULL"
        ).selectExpr(*projection)
        if self._has_crowded_keys:
            hot_keys_df = self._ranked.filter(f"_place = {HOT_KEY_THRESHOLD}").select(
                *self._group
            )
            hot_key_rows_df = lookup_join(
                self._grouped, hot_keys_df, self._group, "left_semi"
            )
            candidates_df = candidates_df.union(hot_key_rows_df.selectExpr(*projection))

        content, lineage = (
            f"struct({', '.join(cols)})"
            for cols in (self.feed.columns, LINEAGE_COLUMNS)
        )
        deduped_df = self._winners().filter("_rivals > 1")
        deduped_df = deduped_df.selectExpr(
            *join_keys, f"{content} AS _content", f"{lineage} AS _lineage"
        )
        reason = f"""CASE
            WHEN {MALFORMED_IDS} IS NOT NULL THEN 'bad_id'
            WHEN {key} IS NULL THEN 'null_key'
            WHEN {content} != _content THEN 'conflict'
            WHEN {lineage} != _lineage THEN 'resent'
        END AS reason"""
        classified_df = lookup_join(
            candidates_df, deduped_df, join_keys, "left"
        ).selectExpr(*columns, reason)
        return classified_df.filter("reason IS NOT NULL").distinct()

    def _winners(self) -> DataFrame:
        return self._ranked.filter("_place = 1 AND _apart IS NULL")
