"""Parse CSV records stored as one string per row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from tillhouse.functions.parsing import empty_as_null

RECORD_TEXT = "record_text"

# Only a leading quote opens a quoted field. Possessive quantifiers prevent stack overflows on
# long values.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_VALID_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!")[^,]*+)'
# Matches a comma and the following field. An unclosed quote extends to the end of the record.
_ANY_FIELD_PATTERN = rf',((?:"{_QUOTED_CONTENT_PATTERN}"?)?[^,]*+)'
_QUOTED_FIELD_PATTERN = rf'^"({_QUOTED_CONTENT_PATTERN})"?'


def is_complete(text: Column) -> Column:
    """Return whether every quoted field ends at its closing quote."""
    return ~text.contains('"') | text.rlike(
        rf"^(?:{_VALID_FIELD_PATTERN},)*+{_VALID_FIELD_PATTERN}\z"
    )


def has_unclosed_quote(text: Column) -> Column:
    """Return whether the last field has an unclosed quote and all preceding fields are valid."""
    return text.contains('"') & text.rlike(
        rf'^(?:{_VALID_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
    )


def count_separators(text: Column) -> Column:
    """Count the field delimiters in a record, stopping at the first malformed field."""
    return regexp_count(text, lit(rf"\G{_VALID_FIELD_PATTERN},"))


def _unquote(field: Column) -> Column:
    unescaped = replace(
        regexp_replace(field, _QUOTED_FIELD_PATTERN, "$1"), lit('""'), lit('"')
    )
    return when(field.startswith('"'), unescaped).otherwise(field)


def parse_fields(record: Column) -> Column:
    """Parse a CSV record into an array of unquoted fields.

    ``from_csv`` is not used because it misparses records truncated immediately after a quote.
    """
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(_ANY_FIELD_PATTERN))
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def field_columns(fields: Column, columns: Sequence[str]) -> list[Column]:
    return [
        empty_as_null(get(fields, index)).alias(name)
        for index, name in enumerate(columns)
    ]


def split_records(
    records: DataFrame, text_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add a ``malformed`` flag and one string column per field, dropping empty records and headers.

    A record is malformed if its field count does not match ``columns``; its fields are then null.
    """
    record = col(text_col)
    well_formed = size("_fields") == len(columns)
    values = field_columns(col("_whole"), columns)
    return (
        records.filter(~record.isin("", ",".join(columns)))
        .withColumn("_fields", parse_fields(record))
        .withColumn("_whole", when(well_formed, col("_fields")))
        .select(*records.columns, (~well_formed).alias("malformed"), *values)
    )
