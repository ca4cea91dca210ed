"""Encode and decode shop events, one JSON object each, in batch or streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    get,
    is_variant_null,
    isnotnull,
    json_object_keys,
    lit,
    schema_of_variant,
    size,
    struct,
    to_json,
    try_validate_utf8,
    when,
)

from tillhouse.functions.money import finite_or_null
from tillhouse.functions.parsing import parse_digits, parse_iso_time
from tillhouse.functions.rows import evaluate_once
from tillhouse.functions.times import utc_day, utc_hour

VIEW = "productView"
ADD_TO_CART = "addToCart"
PURCHASE = "purchase"
RECOMMENDATION_CLICK = "recommendationClick"
EVENT_TYPES = (VIEW, ADD_TO_CART, PURCHASE, RECOMMENDATION_CLICK)

# Message fields in wire order. Numbers are read as variants to preserve their JSON type.
WIRE_FIELDS = {
    "eventType": "string",
    "customerId": "string",
    "productId": "string",
    "timestamp": "string",
    "metadata": "struct<category: string, source: string>",
    "quantity": "variant",
    "totalAmount": "variant",
    "paymentMethod": "string",
    "recommendedProductId": "string",
    "algorithm": "string",
}

# Defaults stored in the event log for missing fields.
LOG_DEFAULTS = {
    "quantity": 0,
    "totalAmount": 0.0,
    "paymentMethod": "",
    "recommendedProductId": "",
    "algorithm": "",
}
LOG_COLUMNS = {
    "eventType": "string",
    "customerId": "string",
    "productId": "string",
    "timestamp": "timestamp",
    "category": "string",
    "source": "string",
    "quantity": "int",
    "totalAmount": "float",
    "paymentMethod": "string",
    "recommendedProductId": "string",
    "algorithm": "string",
    "event_date": "date",
    "event_hour": "int",
}
LOG_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in LOG_COLUMNS.items())

_EVENT_STRUCT_TYPE = (
    "struct<"
    + ", ".join(f"{name}: {dtype}" for name, dtype in WIRE_FIELDS.items())
    + ">"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def _with_wire_fields(messages: DataFrame) -> DataFrame:
    """Add the ``_wire`` struct, which is null unless the payload is a single UTF-8 JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the payload is
    wrapped in an array with a trailing sentinel that holds its checksum, and is accepted only if
    the sentinel parses as the second element. ``from_json`` also skips corrupt fields, whether
    mistyped or invalid JSON. Only those few payloads are parsed again, which also resolves
    duplicate ``metadata`` fields to the last one. ``_faulty`` flags those that still have a type
    mismatch once duplicates are resolved.
    """
    text = col("payload").cast("string")
    checksum = F.hash("payload").cast("string")
    wrapped = concat(
        lit('{"all":['),
        try_validate_utf8(text),
        lit(',{"eventType":"'),
        checksum,
        lit('"}]}'),
    )
    parsed = from_json(
        wrapped, f"all array<{_EVENT_STRUCT_TYPE}>, fault string", _STRICT_JSON_OPTIONS
    )
    elements = col("_parsed.all")
    is_corrupt = isnotnull("_parsed.fault")
    is_single_value = (size(elements) == 2) & (
        get(elements, 1)["eventType"] == checksum
    )
    is_json = ~is_corrupt | json_object_keys(text).isNotNull()
    last_metadata = from_json(text, "metadata variant", _STRICT_JSON_OPTIONS)[
        "metadata"
    ]
    metadata_type = when(is_corrupt, schema_of_variant(last_metadata))
    return (
        messages.withColumn("_parsed", evaluate_once(parsed))
        .withColumn(
            "_sound_metadata", evaluate_once(metadata_type.rlike("^(OBJECT|VOID)"))
        )
        .withColumns(
            {
                "_wire": when(is_single_value & is_json, get(elements, 0)),
                "_faulty": is_corrupt & expr("_sound_metadata IS NOT TRUE"),
            }
        )
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the flattened wire fields and the parsed ``event_time`` to messages.

    Malformed payloads never fail the job: if ``readable`` is false, all fields are null. Missing
    and ``mistyped`` fields are also null, except that string fields keep any value as JSON text.
    """
    wire = col("_wire")
    metadata = when(expr("_sound_metadata IS NOT FALSE"), wire["metadata"])
    numeric_columns, mistyped = [], col("_faulty")
    for name, json_types, target_type in (
        ("quantity", "BIGINT", "int"),
        ("totalAmount", "BIGINT|DECIMAL|DOUBLE", "double"),
    ):
        raw = wire[name]
        number = when(
            schema_of_variant(raw).rlike(f"^({json_types})"), raw.try_cast(target_type)
        )
        numeric_columns.append(number.alias(name))
        mistyped |= raw.isNotNull() & ~is_variant_null(raw) & number.isNull()
    return _with_wire_fields(messages).select(
        *messages.columns,
        wire.isNotNull().alias("readable"),
        mistyped.alias("mistyped"),
        *[f"_wire.{name}" for name, dtype in WIRE_FIELDS.items() if dtype == "string"],
        *[metadata[name].alias(name) for name in ("category", "source")],
        *numeric_columns,
        evaluate_once(parse_iso_time(wire["timestamp"])).alias("event_time"),
    )


def to_log_rows(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten every message, even if malformed, to an event log row, keeping ``extra_columns``."""
    events = decode_messages(messages.select("payload", *extra_columns)).fillna(
        LOG_DEFAULTS
    )
    log_rows = events.withColumns(
        {
            "timestamp": col("event_time"),
            "event_date": utc_day("event_time"),
            "event_hour": utc_hour("event_time"),
        }
    )
    return log_rows.select(
        *[col(name).cast(dtype) for name, dtype in LOG_COLUMNS.items()], *extra_columns
    )


def get_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that fail validation, each with the first applicable ``reason``."""
    text = col("payload").cast("string")
    reason = (
        when(text.isNull() | text.rlike(r"^\s*\z"), "empty")
        .when(~col("readable"), "not_object")
        .when(col("mistyped"), "bad_field")
        .when(col("event_time").isNull(), "bad_time")
        .when(
            col("eventType").isNull() | ~col("eventType").isin(*EVENT_TYPES),
            "unknown_type",
        )
    )
    validated = decode_messages(messages).withColumn("reason", evaluate_once(reason))
    return validated.filter(col("reason").isNotNull()).select(
        *messages.columns, "reason"
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each event to a JSON ``payload``, omitting nulls but always writing ``metadata``."""
    values = {
        "eventType": col("event_type"),
        "customerId": col("customer_id").cast("string"),
        "productId": col("product_id").cast("string"),
        "timestamp": col("event_time"),
        "metadata": struct("metadata.category", "metadata.source"),
        "quantity": col("quantity"),
        "totalAmount": finite_or_null(col("total_amount")),
        "paymentMethod": col("payment_method"),
        "recommendedProductId": col("recommended_product_id").cast("string"),
        "algorithm": col("algorithm"),
    }
    options = {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss",
        "timeZone": "UTC",
        "ignoreNullFields": "true",
    }
    event = struct(*[values[name].alias(name) for name in WIRE_FIELDS])
    return events.select(to_json(event, options).alias("payload"))


def decode_events(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Deserialize events written by :func:`encode_events`, keeping ``extra_columns``."""
    return decode_messages(messages).select(
        *extra_columns,
        col("eventType").alias("event_type"),
        parse_digits(col("customerId")).alias("customer_id"),
        parse_digits(col("productId")).alias("product_id"),
        "event_time",
        struct("category", "source").alias("metadata"),
        "quantity",
        col("totalAmount").alias("total_amount"),
        col("paymentMethod").alias("payment_method"),
        parse_digits(col("recommendedProductId")).alias("recommended_product_id"),
        "algorithm",
    )


def filter_events_by_type(
    events: DataFrame, event_type: str, *required_columns: str
) -> DataFrame:
    """Return the events that match ``event_type`` exactly and have no null required columns."""
    return events.filter(col("event_type") == event_type).dropna(
        subset=list(required_columns)
    )


def decode_purchase_events(messages: DataFrame) -> DataFrame:
    """Decode purchase events, keeping their topic partition, offset and broker timestamp."""
    # Prefilter to skip most parsing: a purchase must contain that literal or a Unicode escape.
    text = col("payload").cast("string")
    candidates = messages.filter(text.contains(PURCHASE) | text.contains("\\u00"))
    events = decode_events(candidates, "partition_id", "message_offset", "broker_time")
    return filter_events_by_type(events, PURCHASE)
