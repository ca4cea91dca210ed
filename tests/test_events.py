import json
import math
from datetime import date
from random import Random

import pytest

from tests.support import assert_same_rows, collect_rows, table, utc
from tillhouse.dataset import EVENTS, SCHEMAS, read_events
from tillhouse.operators.events import (
    decode_events,
    decode_messages,
    get_invalid_messages,
    to_log_rows,
    decode_purchase_events,
)
from tillhouse.sources.topics import (
    MESSAGE_SCHEMA,
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    sasl_plain_options,
    stream_parquet,
)
from tillhouse.streaming.event_log import publish_events
from tillhouse.streaming.queries import event_publish

VALID_FIELDS = '"eventType": "purchase", "timestamp": "2024-05-01T10:00:00"'

# Synthetic malformed payloads, mapped to their expected rejection reasons.
MALFORMED_PAYLOADS = {
    None: "empty",
    b" \t\n": "empty",
    b"{bad": "not_object",
    b"[{}]": "not_object",
    b"{} trailing": "not_object",
    b'{}, {"eventType": "0"}]}': "not_object",
    b"{'eventType': 'purchase'}": "not_object",
    b'{"eventType": "\xff"}': "not_object",
    b'{"totalAmount": NaN}': "not_object",
    b'{"algorithm": [1 2], "eventType": "purchase"}': "not_object",
    b'{"quantity": "2"}': "bad_field",
    b'{"quantity": 2.0}': "bad_field",
    b'{"quantity": 2147483648}': "bad_field",
    b'{"quantity": 1, "quantity": "two"}': "bad_field",
    b'{"totalAmount": "NaN"}': "bad_field",
    b'{"metadata": "{}"}': "bad_field",
    b'{"metadata": {}, "metadata": 5}': "bad_field",
    b'{"metadata": 5, "metadata": {}}': "bad_time",
    b'{"metadata": 5, "metadata": null}': "bad_time",
    b'{"quantity": null, "metadata": null}': "bad_time",
    b'{"timestamp": "2024-05-01T10:00:00", "EventType": "purchase"}': "unknown_type",
}


def messages(spark, *payloads: bytes | None):
    return table(spark, "payload binary", [(payload,) for payload in payloads])


def test_invalid_messages_get_first_matching_rejection_reason(spark):
    valid_payload = (
        f'{{{VALID_FIELDS}, "extra": [1], "quantity": "two", "quantity": 2}}'.encode()
    )
    assert_same_rows(
        get_invalid_messages(messages(spark, valid_payload, *MALFORMED_PAYLOADS)),
        MALFORMED_PAYLOADS.items(),
    )


def test_unreadable_payloads_are_logged_as_nulls_and_defaults(spark):
    unreadable = [
        payload
        for payload, reason in MALFORMED_PAYLOADS.items()
        if reason in ("empty", "not_object")
    ]
    default_row = (None,) * 6 + (0, 0.0, "", "", "", None, None)
    assert collect_rows(to_log_rows(messages(spark, *unreadable))) == [
        default_row
    ] * len(unreadable)


def test_type_mismatch_does_not_affect_other_fields(spark):
    payload = f'{{"metadata": 5, "quantity": "two", "customerId": 7, "totalAmount": 0.5, {VALID_FIELDS}}}'
    assert collect_rows(to_log_rows(messages(spark, payload.encode()))) == [
        ("purchase", "7", None, utc("2024-05-01 10:00"), None, None, 0, 0.5)
        + ("", "", "", date(2024, 5, 1), 10)
    ]


def test_duplicate_metadata_key_uses_last_value(spark):
    valid = '"metadata": {"category": "a"}'
    invalid = '"metadata": 5'
    payloads = [f"{{{valid}, {invalid}}}".encode(), f"{{{invalid}, {valid}}}".encode()]
    assert collect_rows(to_log_rows(messages(spark, *payloads)).select("category")) == [
        (None,),
        ("a",),
    ]


def is_json_object(payload: bytes) -> bool:
    try:
        return isinstance(json.loads(payload.decode()), dict)
    except ValueError:
        return False


def test_fuzzed_payloads_are_readable_iff_valid_json_objects(spark):
    # Generate synthetic corruption by randomly mutating a JSON payload.
    rng = Random(0)
    original = f'{{{VALID_FIELDS}, "metadata": {{"source": [1]}}, "quantity": 12, "x": "a\\"b"}}'.encode()
    mutated = set()
    for _ in range(5000):
        index = rng.randrange(len(original))
        new_byte = rng.choice(b"{}[]\",:\\' \n\x00\xc3-.e0")
        mutated.add(
            original[:index] + bytes([new_byte]) + original[index + rng.randrange(3) :]
        )
    decoded_df = decode_messages(messages(spark, *mutated)).select(
        "payload", "readable"
    )
    assert_same_rows(
        decoded_df, [(payload, is_json_object(payload)) for payload in mutated]
    )


def test_purchase_filter_matches_unicode_escaped_event_type(spark):
    payloads = [
        rb'{"eventType": "purch\u0061se"}',
        b'{"eventType": "purchase"}',
        b'["purchase"]',
    ]
    rows = [(offset, 0, None, payload) for offset, payload in enumerate(payloads)]
    purchases_df = decode_purchase_events(table(spark, MESSAGE_SCHEMA, rows))
    assert collect_rows(purchases_df.select("message_offset")) == [(0,), (1,)]


def test_filter_does_not_duplicate_json_parsing(spark, awkward):
    decoded_df = decode_messages(
        spark.read.parquet(f"{awkward}/topic_messages.parquet")
    )
    filtered_df = decoded_df.filter("eventType = 'purchase' AND event_time IS NOT NULL")
    assert (
        filtered_df._jdf.queryExecution().executedPlan().toString().count('{"all":[')
        == 1
    )


def to_wire_event(event: tuple) -> dict:
    (
        event_type,
        customer_id,
        product_id,
        event_time,
        metadata,
        quantity,
        amount,
        payment_method,
        recommended_id,
        algorithm,
    ) = event
    fields = {
        "eventType": event_type,
        "customerId": None if customer_id is None else str(customer_id),
        "productId": None if product_id is None else str(product_id),
        "timestamp": event_time and event_time.strftime("%Y-%m-%dT%H:%M:%S"),
        "metadata": {
            name: value for name, value in (metadata or {}).items() if value is not None
        },
        "quantity": quantity,
        "totalAmount": amount if amount is not None and math.isfinite(amount) else None,
        "paymentMethod": payment_method,
        "recommendedProductId": None if recommended_id is None else str(recommended_id),
        "algorithm": algorithm,
    }
    return {name: value for name, value in fields.items() if value is not None}


def test_published_payloads_match_source_events(spark, awkward):
    published = event_publish(spark, awkward).collect()
    expected = [
        to_wire_event(event) for event in collect_rows(read_events(spark, awkward))
    ]
    assert sorted(json.dumps(json.loads(row.payload)) for row in published) == sorted(
        map(json.dumps, expected)
    )
    for row in map(lambda row: row.asDict(), published):
        assert "\n" not in row["payload"]
        payload = json.loads(row.pop("payload"))
        assert row.pop("fields") == ",".join(payload)
        assert row == {name: (payload | payload["metadata"]).get(name) for name in row}


def test_stream_is_published_exactly_once_and_round_trips(spark, tmp_path):
    metadata = {"category": 'Café "1"', "source": None}
    event = (
        "productView",
        2**40,
        5,
        utc("2024-05-01 10:00"),
        metadata,
        1,
        0.1,
        "Cash",
        6,
        "x",
    )
    table(spark, SCHEMAS[EVENTS], [event] * 3).write.parquet(str(tmp_path / "events"))
    events_df = stream_parquet(spark, str(tmp_path / "events"), SCHEMAS[EVENTS])
    topic = FolderTopic(str(tmp_path / "topic"))
    with pytest.raises(ValueError, match="checkpoint"):
        publish_events(events_df, topic)
    for _ in range(2):
        query = publish_events(
            events_df, topic, str(tmp_path / "progress"), continuous=False
        )
        query.awaitTermination()
    assert collect_rows(decode_events(topic.read(spark))) == [event] * 3
    offsets_df = topic.read(spark).select("partition_id", "message_offset")
    assert offsets_df.dropna().distinct().count() == 3


@pytest.mark.parametrize("publishers", ["stream table", "table stream", "stream other"])
def test_folder_topic_rejects_conflicting_publishers(spark, tmp_path, publishers):
    events_df = table(spark, SCHEMAS[EVENTS], [("purchase",)])
    events_df.write.parquet(str(tmp_path / "events"))
    topic = FolderTopic(str(tmp_path / "topic"))

    def publish(publisher: str) -> None:
        stream_df = stream_parquet(spark, str(tmp_path / "events"), SCHEMAS[EVENTS])
        source_df = events_df if publisher == "table" else stream_df
        if query := publish_events(
            source_df, topic, str(tmp_path / publisher), continuous=False
        ):
            query.awaitTermination()

    first, second = publishers.split()
    publish(first)
    with pytest.raises(ValueError, match="other messages"):
        publish(second)
    assert topic.read(spark).count() == 1


def test_kafka_options_use_caller_settings():
    # The broker address and credentials are dummy values.
    topic = KafkaTopic(
        "broker.example:9092", "clicks", sasl_plain_options("shop", 'pa"ss\\')
    )
    assert topic.read_options["subscribe"] == topic.write_options["topic"] == "clicks"
    assert topic.read_options["startingOffsets"] == "earliest"
    assert int(topic.stream_options["maxOffsetsPerTrigger"]) > 0
    for options in (topic.read_options, topic.write_options):
        assert options["kafka.bootstrap.servers"] == "broker.example:9092"
        assert options["kafka.security.protocol"] == "SASL_SSL"
        assert options["kafka.sasl.jaas.config"].endswith(
            r'username="shop" password="pa\"ss\\";'
        )
    assert "password" not in repr(topic)


def test_kafka_records_match_folder_topic_schema(spark, awkward):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records_df = from_kafka_records(
        table(spark, schema, [(None, b"{}", 3, 9, utc("2024-05-01"))])
    )
    assert (
        records_df.dtypes
        == FolderTopic(f"{awkward}/topic_messages.parquet").read(spark).dtypes
    )
    assert collect_rows(records_df) == [(9, 3, utc("2024-05-01"), b"{}")]
