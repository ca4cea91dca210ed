"""The star schema: one fact table, five dimensions, and the transforms that build them from feeds.

``dim_sales`` has one row per sale, so it is as large as the fact table. The other dimensions keep
the first version seen of each key (SCD Type 0).
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.feeds import (
    AGENTS,
    BRANCHES,
    COLUMN_NAME_CORRECTIONS,
    LINEAGE_COLUMNS,
    TRANSACTIONS,
    Feed,
)
from tillhouse.functions.money import (
    DEFAULT_MULTIPLIERS,
    PAID_PRICE_COLUMN,
    Multipliers,
    paid_price,
    redeemed_offer,
)
from tillhouse.functions.times import utc_midnight
from tillhouse.operators.conform import conform, cast_feed_columns
from tillhouse.operators.keys import first_per_key
from tillhouse.operators.screening import LOAD_DATE_ORDER, get_accepted_rows

WAREHOUSE_NAMES = COLUMN_NAME_CORRECTIONS | {"name": "sales_agent_name"}


@dataclass(frozen=True)
class StarTable:
    """A warehouse table definition: source feed, key, and attribute columns in schema order."""

    name: str
    feed: Feed
    key: str
    attributes: tuple[str, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, *self.attributes)

    def through(self, attribute: str) -> "StarTable":
        """Return a copy without the columns after ``attribute``, for column pruning on read."""
        return replace(
            self, attributes=self.attributes[: self.attributes.index(attribute) + 1]
        )


# Downstream consumers depend on the names and columns of these six tables.
FACT_SALES = StarTable(
    "fact_sales",
    TRANSACTIONS,
    "transaction_id",
    (
        "customer_id",
        "sales_agent_id",
        "branch_id",
        "product_id",
        "offer",
        "units",
        "unit_price",
        PAID_PRICE_COLUMN,
    ),
)
DIM_SALES = StarTable(
    "dim_sales",
    TRANSACTIONS,
    "transaction_id",
    (
        "transaction_date",
        "is_online",
        "payment_method",
        "shipping_address",
        *LINEAGE_COLUMNS,
    ),
)
DIM_PRODUCT = StarTable(
    "dim_product",
    TRANSACTIONS,
    "product_id",
    ("product_name", "product_category", *LINEAGE_COLUMNS),
)
DIM_CUSTOMER = StarTable(
    "dim_customer",
    TRANSACTIONS,
    "customer_id",
    ("customer_fname", "customer_lname", "customer_email", *LINEAGE_COLUMNS),
)
DIM_BRANCH = StarTable(
    "dim_branch",
    BRANCHES,
    "branch_id",
    ("location", "establish_date", "class", *LINEAGE_COLUMNS),
)
DIM_AGENT = StarTable(
    "dim_agent",
    AGENTS,
    "sales_person_id",
    ("sales_agent_name", "hire_date", *LINEAGE_COLUMNS),
)
STAR_TABLES = (FACT_SALES, DIM_SALES, DIM_PRODUCT, DIM_CUSTOMER, DIM_BRANCH, DIM_AGENT)
PRODUCT_NAMES = DIM_PRODUCT.through("product_name")


def with_offer_and_price(
    transactions_df: DataFrame, multipliers: Multipliers = DEFAULT_MULTIPLIERS
) -> DataFrame:
    """Add the redeemed ``offer`` and the price paid after applying it."""
    with_offer_df = transactions_df.withColumn("offer", redeemed_offer())
    return with_offer_df.withColumn(PAID_PRICE_COLUMN, paid_price(multipliers))


def extract_sales(
    transactions_df: DataFrame, last_column: str = "load_source"
) -> DataFrame:
    """Validate and deduplicate landed transactions into the sales the warehouse would load.

    ``last_column`` is the last feed column the caller needs. Later columns only break ties between
    rows that match on all earlier ones, so they are pruned from the scan and the shuffle.
    The offer and paid price are added if ``unit_price`` is retained.
    """
    columns = TRANSACTIONS.landed_columns
    pruned_columns = set(columns[columns.index(last_column) + 1 :]) - set(
        LOAD_DATE_ORDER
    )
    sales_df = get_accepted_rows(
        TRANSACTIONS, conform(TRANSACTIONS, transactions_df.drop(*pruned_columns))
    )
    return (
        sales_df if "unit_price" in pruned_columns else with_offer_and_price(sales_df)
    )


def project_to_table(
    table: StarTable, rows: DataFrame, *extra_columns: str
) -> DataFrame:
    """Project typed feed rows onto the table's columns, followed by ``extra_columns``."""
    columns = dict.fromkeys([*table.columns, *extra_columns])
    return rows.withColumnsRenamed(WAREHOUSE_NAMES).select(
        *[
            utc_midnight(name).alias(name) if name == "load_date" else name
            for name in columns
        ]
    )


def get_dimension_candidates(table: StarTable, landed_df: DataFrame) -> DataFrame:
    """Return a landed feed's distinct candidate dimension rows: one per key, version and load."""
    return project_to_table(table, cast_feed_columns(table.feed, landed_df)).distinct()


def dimension(
    table: StarTable, rows: DataFrame, arrival_order: tuple[str, ...] = LOAD_DATE_ORDER
) -> DataFrame:
    """Return the first conformed row per non-null key, ordered by arrival and then by attributes."""
    keyed_df = project_to_table(table, rows, *arrival_order).filter(
        col(table.key).isNotNull()
    )
    order_by = list(dict.fromkeys([*arrival_order, *table.attributes]))
    return first_per_key(keyed_df, [table.key], order_by).select(*table.columns)
