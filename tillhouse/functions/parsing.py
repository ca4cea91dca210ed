"""Parse feed strings into typed values. Blank, malformed and out-of-range input returns null.

Each parser validates the format before casting. Spark's casts alone are too permissive
('7.5' as an ID, '2024' as a timestamp), and a failed cast is far slower than a failed regex match.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rlike,
    size,
    sort_array,
    split,
    substring,
    substring_index,
    transform,
    trim,
    try_element_at,
    when,
)

PRICE_TYPE = "decimal(18,2)"

_INTEGER_PATTERN = r"[+-]?[0-9]+(\.0*)?"
_DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_FEED_TIMESTAMP_PATTERN = _DATE_PATTERN + r"([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?"
_ISO_TIMESTAMP_PATTERN = _DATE_PATTERN + r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
_ISO_ZONE_PATTERN = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"
_ZERO_TIMESTAMP = "0000-00-00 00:00:00"
_BASIC_DATE_PATTERN = "^([0-9]{4})([0-9]{2})([0-9]{2})"
# Applied in order to fill in an ISO timestamp's missing separators, time, seconds and time zone.
_ISO_NORMALIZATION_RULES = {
    _BASIC_DATE_PATTERN + "T([0-9]{2})([0-9]{2})([0-9]{2})": "$1-$2-$3T$4:$5:$6",
    _BASIC_DATE_PATTERN + "T([0-9]{2})([0-9]{2})": "$1-$2-$3T$4:$5",
    _BASIC_DATE_PATTERN + r"\z": "$1-$2-$3",
    ",": ".",
    r"^(.{10})\z": "$1T00:00",
    r"^(.{16})(?=[Z+-]|\z)": "$1:00",
    r"^(.{19}(?:\.[0-9]+)?)\z": "$1Z",
}

# Boolean values used by POS systems, matched case-insensitively.
_TRUE_PATTERN = "(?i)true|t|yes|y|1"
_FALSE_PATTERN = "(?i)false|f|no|n|0"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return rlike(text, lit(rf"^ *(?:{pattern}) *\z"))


def empty_as_null(text: Column | str) -> Column:
    """Replace empty strings with null. Nothing is trimmed, so whitespace-only strings are kept."""
    return nullif(text, lit(""))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase a string for comparison, returning null if the result is empty."""
    return nullif(lower(trim(text)), lit(""))


def parse_id(text: Column) -> Column:
    """Parse a 64-bit integer. Accepts '7.0', as exports use that format for ID columns with nulls."""
    integer_part = substring_index(text, ".", 1)
    return when(
        _matches_pattern(text, _INTEGER_PATTERN), integer_part.try_cast("bigint")
    )


def parse_count(text: Column) -> Column:
    """Parse a 32-bit integer, accepting the same formats as :func:`parse_id`."""
    return parse_id(text).try_cast("int")


def parse_digits(text: Column) -> Column:
    """Parse a digits-only string as a 64-bit integer."""
    return when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint"))


def parse_price(text: Column) -> Column:
    """Parse a decimal and round it to cents, with ties rounded away from zero."""
    # Exact rounding of a value like 1e-99999999 would stall a task for minutes.
    is_near_zero = F.abs(text.try_cast("double")) < 0.001
    price = when(is_near_zero, "0").otherwise(text).try_cast(PRICE_TYPE)
    return when(_matches_pattern(text, _DECIMAL_PATTERN), price)


def parse_flag(text: Column) -> Column:
    return when(_matches_pattern(text, _TRUE_PATTERN), True).when(
        _matches_pattern(text, _FALSE_PATTERN), False
    )


def parse_feed_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd``, optionally followed by a space or 'T' and ``HH:mm:ss``, as UTC."""
    return when(
        _matches_pattern(text, _FEED_TIMESTAMP_PATTERN), _to_utc_timestamp(trim(text))
    )


def parse_iso_time(text: Column) -> Column:
    """Parse a basic or extended ISO 8601 calendar timestamp, assuming UTC if it has no offset."""
    full_pattern = rf"^{_ISO_TIMESTAMP_PATTERN}{_ISO_ZONE_PATTERN}\z"
    normalized = text
    for pattern, replacement in _ISO_NORMALIZATION_RULES.items():
        normalized = regexp_replace(normalized, pattern, replacement)
    # Use ``normalized`` only once: each reference repeats every replacement in the generated code.
    return (
        when(text.rlike(rf"^{_ISO_TIMESTAMP_PATTERN}\z"), concat(text, lit("Z")))
        .when(text.rlike(full_pattern), text)
        .otherwise(regexp_extract(normalized, full_pattern, 0))
        .try_cast("timestamp")
    )


def _to_utc_timestamp(text: Column) -> Column:
    """Cast as UTC, zero-filling missing time fields as Spark only accepts a zone after seconds."""
    padding = substring(lit(_ZERO_TIMESTAMP), length(text) + 1, len(_ZERO_TIMESTAMP))
    return concat(text, padding, lit("Z")).try_cast("timestamp")


def parse_city(address: Column) -> Column:
    """Extract the normalized city from a ``[note, ]street[, unit], city, postcode`` address."""
    parts = split(address, ",")
    return when(size(parts) >= 3, normalize_text(try_element_at(parts, lit(-2))))


def word_set(text: Column | str) -> Column:
    """Tokenize text into a sorted array of distinct, lowercase alphanumeric words."""
    words = regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)
    return sort_array(array_distinct(transform(words, lambda word: lower(word))))
