"""Streaming ingestion of landed transactions, as an alternative to the hourly batch load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, zeroifnull

from tillhouse.feeds import TRANSACTIONS
from tillhouse.functions.money import PAID_PRICE_COLUMN
from tillhouse.functions.times import utc_day
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.warehouse import Warehouse
from tillhouse.streaming.jobs import MergeJob


class SalesLoader(MergeJob):
    """Loads each batch's new sales into the warehouse and updates daily revenue per branch.

    The totals are committed before the warehouse is written. On replay, either the batch's totals
    are already committed, or the fact table is still missing exactly the sales to be counted.
    """

    keys = ("sale_day", "branch_id")
    schema = "sale_day date, branch_id bigint, sale_count bigint, total_revenue decimal(38,4)"

    def __init__(
        self, warehouse: Warehouse, folder: str, checkpoint: str | None = None
    ):
        super().__init__(warehouse.spark, folder, checkpoint)
        self.warehouse = warehouse

    def _merge(self, transactions: DataFrame, batch_id: int) -> None:
        batch = self.warehouse.screen({TRANSACTIONS: transactions})
        new_sales = self.warehouse.unseen_sales(batch)
        self.table.commit(
            batch_id, self._new_totals(new_sales, self.table.read(batch_id))
        )
        self.warehouse.load_batch(batch)

    def _new_totals(self, new_sales: DataFrame, stored_totals: DataFrame) -> DataFrame:
        batch_totals = new_sales.groupBy(
            utc_day("transaction_date").alias("sale_day"), "branch_id"
        ).agg(count("*").alias("sales"), F.sum(PAID_PRICE_COLUMN).alias("revenue"))
        batch_revenue = col("revenue")
        stored_revenue = col("total_revenue")
        return lookup_join(batch_totals, stored_totals, self.keys, "left").withColumns(
            {
                "sale_count": col("sales") + zeroifnull("sale_count"),
                "total_revenue": coalesce(
                    batch_revenue + stored_revenue, batch_revenue, stored_revenue
                ),
            }
        )

    def result(self) -> DataFrame:
        return self.table.read().withColumn(
            "total_revenue", col("total_revenue").cast("double")
        )
