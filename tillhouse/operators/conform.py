"""Cast a feed's string columns to their warehouse types."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, trim

from tillhouse.feeds import Feed
from tillhouse.functions.money import OFFER_CODES, OfferRule, offer_flag
from tillhouse.functions.parsing import (
    empty_as_null,
    parse_count,
    parse_feed_time,
    parse_flag,
    parse_id,
    parse_price,
)

MALFORMED_IDS = "malformed_ids"

# Parsers for the non-ID, non-string columns whose format is the same in every till dialect.
_PARSERS = {
    "units": parse_count,
    "unit_price": parse_price,
    "is_online": parse_flag,
    "establish_date": parse_feed_time,
    "hire_date": parse_feed_time,
    "load_date": lambda text: text.try_cast("date"),
}


@dataclass(frozen=True)
class TillDialect:
    """Vendor-specific till formats for offer flags and sale timestamps."""

    offer_rule: OfferRule = OfferRule.TRUE
    parse_sale_time: Callable[[Column], Column] = parse_feed_time


DEFAULT_DIALECT = TillDialect()


def _get_string_columns(rows: DataFrame) -> list[str]:
    return [name for name, dtype in rows.dtypes if dtype == "string"]


def _describe_malformed_ids(id_columns: list[str]) -> Column:
    errors = [
        expr(
            f"if({name} IS NULL AND trim(_sent_{name}) != '', '{name}=' || _sent_{name}, NULL)"
        )
        for name in id_columns
    ]
    return empty_as_null(concat_ws("; ", *errors))


def has_loadable_ids(feed: Feed) -> Column:
    """Return whether a raw row's key is valid and all of its IDs are valid or blank."""
    is_valid = parse_id(col(feed.key)).isNotNull()
    for name in feed.ids:
        is_valid &= parse_id(col(name)).isNotNull() | empty_as_null(trim(name)).isNull()
    return is_valid


def cast_feed_columns(
    feed: Feed, rows: DataFrame, dialect: TillDialect = DEFAULT_DIALECT
) -> DataFrame:
    """Cast a feed's ID, numeric, date/time and channel flag columns that are still strings.

    Invalid values become null. To distinguish invalid IDs from missing ones, ``malformed_ids``
    lists the raw value of each non-blank invalid ID in the row, and is null if there are none.
    """
    parsers = _PARSERS | dict.fromkeys(feed.ids, parse_id)
    parsers["transaction_date"] = dialect.parse_sale_time
    string_columns = _get_string_columns(rows)
    typed = {
        name: parsers[name](col(name)) for name in string_columns if name in parsers
    }
    id_columns = [name for name in feed.ids if name in string_columns]
    raw_ids = {f"_sent_{name}": col(name) for name in id_columns}
    validated = rows.withColumns(typed | raw_ids).withColumn(
        MALFORMED_IDS, _describe_malformed_ids(id_columns)
    )
    return validated.drop(*raw_ids)


def conform(
    feed: Feed, rows: DataFrame, dialect: TillDialect = DEFAULT_DIALECT
) -> DataFrame:
    """Prepare landed rows for loading: cast columns, parse offer flags and null empty strings."""
    typed = cast_feed_columns(feed, rows, dialect)
    string_columns = [
        name for name in _get_string_columns(typed) if name in feed.columns
    ]
    flags = {
        name: offer_flag(name, dialect.offer_rule)
        for name in string_columns
        if name in OFFER_CODES
    }
    return typed.withColumns(
        {name: empty_as_null(name) for name in string_columns} | flags
    )
