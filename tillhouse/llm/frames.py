"""Column expressions and DataFrame helpers shared by the operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    transform,
    xxhash64,
    zeroifnull,
)

from tillhouse.workspace import materialize_and_count

# Two rows share this key only if they have the same id and the same text. It is never null.
ROW_KEY = ["id_hash", "text_hash"]
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def utf8_bytes(text: Column | str = "text") -> Column:
    """Return the UTF-8 bytes of a text column, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def word_count(text: Column | str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"\S+"))).cast("long")


def row_key() -> list[Column]:
    return [xxhash64("doc_id").alias("id_hash"), xxhash64("text").alias("text_hash")]


def pack_rows(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``columns``, avoiding name collisions."""
    return rows.select(F.struct("*").alias("row"), *columns)


def unpack_rows(rows: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Restore the columns nested by :func:`pack_rows`, replacing or appending those in ``results``."""
    columns = {
        name.lower() if name.lower() in results else name: col("row")[name]
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *[column.alias(name) for name, column in {**columns, **results}.items()]
    )


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating the struct only once."""
    packed_df = pack_rows(rows, struct.alias("result"))
    field_names = packed_df.schema["result"].dataType.names
    return unpack_rows(packed_df, {name: col("result")[name] for name in field_names})


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and reuse it throughout ``body``, including inside array functions."""
    return transform(array(value), lambda x: body(x))[0]


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame in the shared workspace and return it with its row count.

    Shuffle files are cleaned up immediately, so a multi-step job only needs enough disk space for
    its largest step rather than for all steps combined.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize_and_count(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialize_rows(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame with :func:`materialize_with_count`, discarding the row count."""
    return materialize_with_count(rows)[0]
