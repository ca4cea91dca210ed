"""Row-level expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, sha2, struct, to_json, unhex


def row_digest() -> Column:
    """Return the SHA-256 hash of all columns, to identify rows that have no natural key."""
    json_options = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timeZone": "UTC"}
    return unhex(sha2(to_json(struct("*"), json_options), 256))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator to prevent re-evaluation.

    The optimizer inlines a plain column's expression into downstream filters and inferred
    constraints, but it does not inline expressions inside a generator.
    """
    return explode(array(expr))
