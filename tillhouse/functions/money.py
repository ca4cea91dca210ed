"""Offer and amount expressions. Prices are decimals, so sums do not depend on row order."""

from collections.abc import Mapping
from decimal import Decimal
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, equal_null, lit, when

from tillhouse.functions.parsing import parse_flag

PAID_PRICE_COLUMN = "total_paid_price_after_discount"
PAID_PRICE_TYPE = "decimal(20,4)"

# Maps each offer flag column to its offer code, in order of precedence.
OFFER_CODES = {
    "offer_1": "1",
    "offer_2": "2",
    "offer_3": "3",
    "offer_4": "4",
    "offer_5": "5",
}

Multipliers = Mapping[str, Decimal | float]

# Fraction of the unit price paid under each offer.
DEFAULT_MULTIPLIERS = {"1": 0.15, "2": 0.25, "3": 0.35, "4": 0.45, "5": 0.50}
# For shops where only the first offer changes the price.
FIRST_OFFER_ONLY = {"1": 0.15}
# The default values interpreted as discount rates instead: 15% off, 25% off and so on.
PERCENT_OFF = {"1": 0.85, "2": 0.75, "3": 0.65, "4": 0.55, "5": 0.50}


class OfferRule(StrEnum):
    """How a POS system encodes a redeemed offer."""

    TRUE = "true"
    PRESENT = "present"
    CODE = "code"


def offer_flag(col_name: str, rule: OfferRule) -> Column:
    """Parse one of the five string offer flags as a boolean.

    An offer is redeemed if its flag is a recognized true value (``TRUE``), any non-empty string
    (``PRESENT``), or the matching offer code (``CODE``).
    """
    match OfferRule(rule):
        case OfferRule.TRUE:
            return parse_flag(col(col_name))
        case OfferRule.PRESENT:
            return col(col_name) != ""
        case OfferRule.CODE:
            return col(col_name) == OFFER_CODES[col_name]


def redeemed_offer(rule: OfferRule | None = None) -> Column:
    """Return the code of the first flagged offer, or null. String flags require a ``rule``."""
    flags = {
        name: offer_flag(name, rule) if rule else col(name) for name in OFFER_CODES
    }
    return coalesce(*[when(flag, OFFER_CODES[name]) for name, flag in flags.items()])


def paid_price(multipliers: Multipliers = DEFAULT_MULTIPLIERS) -> Column:
    """Return the price paid per unit: ``unit_price`` times the ``offer`` multiplier, if any.

    The result does not depend on quantity. Whole-percent multipliers need no rounding.
    """
    multiplier_cases = [
        when(equal_null("offer", lit(code)), Decimal(str(multiplier)))
        for code, multiplier in multipliers.items()
    ]
    return (col("unit_price") * coalesce(*multiplier_cases, lit(Decimal(1)))).cast(
        PAID_PRICE_TYPE
    )


def line_amount() -> Column:
    """Compute units times unit price, before offers. The amount is negative for returned items."""
    return col("units") * col("unit_price")


def gross() -> Column:
    """Return the line amount, or 0 if ``units`` or ``unit_price`` is null."""
    return coalesce(line_amount(), lit(0))


def finite_or_null(amount: Column) -> Column:
    """Replace infinite and NaN amounts with null."""
    return when(F.abs(amount) < float("inf"), amount)


def round_to_cents(total: Column) -> Column:
    """Round a floating-point total to cents, treating null (an empty sum) as 0."""
    return F.round(coalesce(total, lit(0.0)), 2)
