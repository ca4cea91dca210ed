"""CSV I/O that preserves whitespace, quotes, backslashes and line breaks on a round trip."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# As in RFC 4180, quotes are escaped by doubling and there is no other escape character.
DIALECT = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "timeZone": "UTC",
}
WRITE_OPTIONS = DIALECT | {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Keep files small: multiline CSV is not splittable, so each file is read by a single task.
ROWS_PER_FILE = 250_000


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | str | None = None,
    *,
    separator: str = ",",
    header: bool = True,
    multi_line: bool = True,
    corrupt_record_column: str | None = None,
) -> DataFrame:
    """Read CSV files, treating empty fields as null and timestamps without an offset as UTC.

    Without a ``schema``, column names come from the header and types are inferred from a full
    scan. With one, a mismatched header fails the read instead of silently misaligning values.

    Malformed records also fail the read, unless ``corrupt_record_column`` names a string column in
    the schema to store them. Disable ``multi_line`` for files known to have no embedded line
    breaks, so that Spark can split large files across tasks.
    """
    return spark.read.options(**DIALECT).csv(
        paths,
        schema=schema,
        inferSchema=schema is None,
        enforceSchema=False,
        sep=separator,
        header=header,
        multiLine=multi_line,
        mode="PERMISSIVE" if corrupt_record_column else "FAILFAST",
        columnNameOfCorruptRecord=corrupt_record_column,
    )


def write_csv(
    rows: DataFrame,
    folder: str,
    *,
    replace: bool = False,
    separator: str = ",",
    partition_by: Sequence[str] = (),
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write rows as CSV files with headers. Reading the files in name order preserves sort order.

    The write fails if the folder exists, unless ``replace`` is set. A partitioned write overwrites
    only the partitions present in the input (dynamic partition overwrite).
    """
    writer = rows.write.partitionBy(*partition_by).options(
        **WRITE_OPTIONS,
        partitionOverwriteMode="dynamic",
        maxRecordsPerFile=rows_per_file,
    )
    writer.csv(folder, mode="overwrite" if replace else "errorifexists", sep=separator)


def write_single_csv(report_df: DataFrame, folder: str) -> None:
    """Overwrite a folder with a single CSV file. Intended for exporting aggregated reports.

    Uses ``repartition`` rather than ``coalesce`` to keep the upstream aggregation parallel.
    """
    write_csv(report_df.repartition(1), folder, replace=True, rows_per_file=0)
