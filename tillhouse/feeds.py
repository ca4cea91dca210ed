"""Schemas of the three CSV feeds sent by the shops, and the lineage columns added at ingestion."""

from collections.abc import Sequence
from dataclasses import dataclass

LINEAGE_COLUMNS = ("load_date", "load_source")
DEFAULT_LOAD_SOURCE = "source1"


@dataclass(frozen=True)
class Feed:
    """Schema definition for a source feed.

    ``columns`` are in file order, ``key`` is the business key, and ``ids`` lists all ID columns,
    including the key.
    """

    name: str
    key: str
    ids: tuple[str, ...]
    columns: tuple[str, ...]

    @property
    def landed_columns(self) -> tuple[str, ...]:
        return self.columns + LINEAGE_COLUMNS

    @property
    def raw_schema(self) -> str:
        """The all-string schema of the feed in a raw drop."""
        return string_schema(self.columns)

    @property
    def landed_schema(self) -> str:
        """The all-string schema in a landing slot: feed columns followed by lineage columns."""
        return string_schema(self.landed_columns)


def string_schema(columns: Sequence[str]) -> str:
    return ", ".join(f"{name} string" for name in columns)


# Column names match the CSV headers from the point-of-sale (POS) systems, including typos.
TRANSACTIONS = Feed(
    name="sales_transactions",
    key="transaction_id",
    ids=("transaction_id", "customer_id", "sales_agent_id", "branch_id", "product_id"),
    columns=(
        "transaction_date",
        "transaction_id",
        "customer_id",
        "customer_fname",
        "cusomter_lname",
        "cusomter_email",
        "sales_agent_id",
        "branch_id",
        "product_id",
        "product_name",
        "product_category",
        "offer_1",
        "offer_2",
        "offer_3",
        "offer_4",
        "offer_5",
        "units",
        "unit_price",
        "is_online",
        "payment_method",
        "shipping_address",
    ),
)
BRANCHES = Feed(
    name="branches",
    key="branch_id",
    ids=("branch_id",),
    columns=("branch_id", "location", "establish_date", "class"),
)
AGENTS = Feed(
    name="sales_agents",
    key="sales_person_id",
    ids=("sales_person_id",),
    columns=("sales_person_id", "name", "hire_date"),
)
FEEDS = (BRANCHES, AGENTS, TRANSACTIONS)

# Maps the two misspelled feed columns to their warehouse names.
COLUMN_NAME_CORRECTIONS = {
    "cusomter_lname": "customer_lname",
    "cusomter_email": "customer_email",
}
