"""Streaming enrichment of purchase events with warehouse dimensions."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.events import decode_purchase_events
from tillhouse.operators.joins import lookup_join, build_scan_filter
from tillhouse.operators.star import DIM_CUSTOMER, DIM_PRODUCT, StarTable
from tillhouse.session import cached
from tillhouse.streaming.jobs import BatchAppendJob


class EnrichedPurchases(BatchAppendJob):
    """Appends purchases with product attributes and a flag for a match in the customer dimension.

    ``read_dimension``, such as ``Warehouse.read_latest``, is called for every batch, so new loads
    are visible without a restart. Both dimensions grow with the business, so they are filtered to
    the batch's join keys instead of being broadcast or shuffled in full.
    """

    schema = (
        "partition_id bigint, message_offset bigint, customer_id bigint, product_id bigint, "
        "total_amount double, product_name string, product_category string, known_customer boolean"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        checkpoint: str | None = None,
        *,
        read_dimension: Callable[[StarTable], DataFrame],
    ):
        super().__init__(spark, folder, checkpoint)
        self.read_dimension = read_dimension

    def _writer(self, messages: DataFrame) -> DataStreamWriter:
        purchases = decode_purchase_events(messages).select(
            "partition_id",
            "message_offset",
            "customer_id",
            "product_id",
            "total_amount",
        )
        return purchases.writeStream.foreachBatch(self._append)

    def _append(self, purchases: DataFrame, batch_id: int) -> None:
        columns_by_dimension = {
            DIM_PRODUCT: ["product_name", "product_category"],
            DIM_CUSTOMER: [lit(True).alias("known_customer")],
        }
        with cached(purchases):
            enriched = purchases
            for table, columns in columns_by_dimension.items():
                dimension = self.read_dimension(table).transform(
                    build_scan_filter(purchases, table.key)
                )
                enriched = lookup_join(
                    enriched, dimension.select(table.key, *columns), [table.key], "left"
                )
            self._store(enriched.fillna({"known_customer": False}), batch_id)
