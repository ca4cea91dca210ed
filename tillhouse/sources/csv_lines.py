"""Parallel reader for large or malformed CSV files that may contain multiline values.

Spark's multiline reader uses one task per file, and an unclosed quote consumes the rest of that
file. This reader loads files as text lines, which can be split across tasks. Scanning from the top,
a record is one or more whole lines with exactly the expected number of fields. A line that does not
start a valid record is marked malformed, and parsing resumes at the next line.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    isnotnull,
    isnull,
    lag,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from tillhouse.functions.rows import evaluate_once
from tillhouse.operators.records import (
    RECORD_TEXT,
    has_unclosed_quote,
    field_columns,
    parse_fields,
    is_complete,
    count_separators,
)
from tillhouse.workspace import materialize_and_count

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


class CsvLines:
    """Text lines from CSV files or folders, materialized so line IDs are stable across passes."""

    def __init__(self, spark: SparkSession, paths: list[str]):
        lines_df = spark.read.text(
            paths, lineSep="\n", recursiveFileLookup=True
        ).select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("line"),
            col("value").alias("text"),
            has_unclosed_quote(col("value")).alias("opens"),
        )
        self._lines, self._open_lines = materialize_and_count(
            lines_df, counting="opens"
        )

    def first_lines(self) -> DataFrame:
        """Return each non-empty ``file`` with the ``text`` of its first line."""
        first_line = _strip_carriage_return(min_by("text", "line"))
        return (
            self._lines.filter("split = 0")
            .groupBy("file")
            .agg(first_line.alias("text"))
        )

    def records(self, columns: Sequence[str]) -> DataFrame:
        """Parse the lines into one row per record or malformed line.

        Each row has ``file``, the raw text, a ``malformed`` flag and the given columns. Empty lines
        are skipped, and empty fields are null.
        """
        raw_df = self._lines.select("file", "text")
        if self._open_lines:
            span_lines_df, _ = materialize_and_count(
                self._lines_of(
                    _find_multiline_spans(self._quoted_lines(), len(columns))
                )
            )
            sorted_lines = sort_array(collect_list(struct("split", "line", "text")))
            multiline_df = (
                self._lines.join(span_lines_df, "line")
                .groupBy("file", "record")
                .agg(array_join(sorted_lines["text"], "\n"))
            )
            single_line_df = self._lines.join(
                span_lines_df, "line", "left_anti"
            ).select("file", "text")
            raw_df = single_line_df.union(multiline_df.drop("record"))

        text = col(RECORD_TEXT)
        is_valid = size("fields").eqNullSafe(len(columns))
        return (
            raw_df.select(
                "file", _strip_carriage_return(col("text")).alias(RECORD_TEXT)
            )
            .filter(text != "")
            .withColumn(
                "fields", evaluate_once(when(is_complete(text), parse_fields(text)))
            )
            .select(
                "file",
                RECORD_TEXT,
                (~is_valid).alias("malformed"),
                *field_columns(when(is_valid, col("fields")), columns),
            )
        )

    def _quoted_lines(self) -> DataFrame:
        """Parse each line containing a quote both as a record start and as a continuation.

        A ``calm`` line leaves no quote open in either case, so no record extends past it. These
        boundaries divide a file into ``section`` groups that can be resolved independently. The
        few lines at the edges of input splits share a null ``section`` within their file.
        """
        text = _strip_carriage_return(col("text"))
        continuation_text = concat(lit('"'), text)
        split_window = Window.partitionBy("file", "split")
        boundary = when(col("calm"), col("line"))
        prev_boundary = F.max(boundary).over(
            split_window.orderBy("line").rowsBetween(*_PRECEDING_FRAME)
        )
        return (
            self._lines.filter(col("text").contains('"'))
            .select(
                "file",
                "split",
                "line",
                when(col("opens"), count_separators(text)).alias("opened"),
                count_separators(continuation_text).alias("added"),
                (~has_unclosed_quote(continuation_text)).alias("stops"),
                is_complete(continuation_text).alias("closes"),
            )
            .withColumn("calm", col("stops") & isnull("opened"))
            .withColumns(
                {
                    "section": when(
                        col("line") <= F.max(boundary).over(split_window), prev_boundary
                    ),
                    "after_calm": lag("calm", 1, False).over(
                        split_window.orderBy("line")
                    ),
                    "at": struct("split", "line"),
                }
            )
            .filter("NOT (calm AND after_calm)")
        )

    def _lines_of(self, spans_df: DataFrame) -> DataFrame:
        """Expand spans to one row per ``line``, using the span's first line ID as ``record``."""
        split_bounds_df = self._lines.groupBy("file", "split").agg(
            F.min("line").alias("low"), F.max("line").alias("high")
        )
        same_split_df = spans_df.filter("first.split = last.split").selectExpr(
            "first.line AS record", "first.line AS low", "last.line AS high"
        )
        cross_split_df = (
            spans_df.filter("first.split < last.split")
            .join(split_bounds_df, "file")
            .filter("split BETWEEN first.split AND last.split")
            .selectExpr(
                "first.line",
                "if(split = first.split, first.line, low)",
                "if(split = last.split, last.line, high)",
            )
        )
        return same_split_df.union(cross_split_df).selectExpr(
            "record", "explode(sequence(low, high)) AS line"
        )


def _find_multiline_spans(quoted_lines_df: DataFrame, num_columns: int) -> DataFrame:
    """Return the ``first`` and ``last`` line of each multiline record.

    A line with an unclosed quote can only pair with the next line that terminates it, and only if
    the span has ``num_columns`` fields. Among candidates with the same end line, the earliest start
    is selected, unless that line already ends another record. In a chain of such overlapping
    candidates, every second one is kept.
    """
    section_window = Window.partitionBy("file", "section")
    terminator = when(col("stops"), struct("at", "total", "closes"))
    candidates_df = (
        quoted_lines_df.withColumn(
            "total", F.sum("added").over(section_window.orderBy("at"))
        )
        .withColumn(
            "stop",
            F.min(terminator).over(
                section_window.orderBy(desc("at")).rowsBetween(*_PRECEDING_FRAME)
            ),
        )
        .filter(f"stop.closes AND opened + stop.total - total = {num_columns - 1}")
        .groupBy("file", "section", col("stop.at").alias("last"))
        .agg(
            F.min(when(col("stops"), col("at"))).alias("edge"),
            F.min(when(~col("stops"), col("at"))).alias("inside"),
        )
    )
    span_window = section_window.orderBy("last")
    overlaps_prev = coalesce(col("edge") == lag("last").over(span_window), lit(False))
    chain_start = F.max(when(~col("rival") | isnotnull("inside"), col("number")))
    overlaps_selected = col("rival") & lag("stands").over(span_window)
    return (
        candidates_df.withColumns(
            {"rival": overlaps_prev, "number": row_number().over(span_window)}
        )
        .withColumn("stands", (col("number") - chain_start.over(span_window)) % 2 == 0)
        .withColumn("first", coalesce(when(~overlaps_selected, col("edge")), "inside"))
        .filter("stands")
        .select("file", "first", "last")
    )
