"""A small dataset in which nearly every row is an edge case.

All names, addresses and malformed strings are synthetic. Values are sampled from short lists,
so ties, duplicates, nulls and boundary timestamps are common.
"""

import json
import math
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import utc
from tillhouse.feeds import AGENTS, BRANCHES, TRANSACTIONS

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_COLUMN_TYPES = {
    "transaction_date": _TIMESTAMP_TYPE,
    "event_time": _TIMESTAMP_TYPE,
    "broker_time": _TIMESTAMP_TYPE,
    "units": pa.int32(),
    "quantity": pa.int32(),
    "unit_price": pa.decimal128(18, 2),
}

_TEXTS = [
    None,
    "",
    " ",
    "Ann",
    "ann",
    " Ann ",
    "Änn",
    "\U0001f600",
    "Ａ",
    'A "B", C;',
    "a\\",
]
_TEXTS += ["line\nbreak", "crlf\r\nbreak", "#hash", "null"]
_ADDRESSES = [
    None,
    "",
    "no commas",
    "a, b",
    "1 Elm St, Ayr, 1",
    '"x"\n, 2 Oak,  AYR , 2',
    "3, , 4",
]
_ADDRESSES += ["5 Rue, Évry, 6"]
_PRODUCT_NAMES = [
    None,
    "",
    "--",
    "Red Tea Pot",
    "red pot TEA",
    "Red Tea Pot XL",
    "Big Red Tea Pot",
]
_PRODUCT_NAMES += ['Mug 12"', "Café Mug"]
_FLAGS = [None, None, False, True]
_PRICES = [
    None,
    *map(Decimal, ["0", "-1", "1.99", "2", "9.99", "10", "10", "20", "50", "50.01"]),
]
_DAYS = [
    "2023-11-30",
    "2023-12-01",
    "2023-12-16",
    "2024-01-15",
    "2024-01-16",
    "2024-02-14",
]
_DAYS += [
    "2024-03-10",
    "2024-04-30",
    "2024-05-01",
    "2024-05-17",
    "2024-05-31",
    "2024-06-01",
]
_LOAD_DATES = [
    date.fromisoformat(day) for day in ("2024-01-15", "2024-01-31", "2024-05-01")
]
_DATE_TEXTS = [
    None,
    "",
    "junk",
    "2020-06-15",
    " 2020-06-15 ",
    "2020-02-30",
    "2020-6-1",
    "2020",
]
_DATE_TEXTS += [
    "2020-06-15T01:02:03",
    "2020-06-15 24:00:00",
    "2020-06-15 01:02",
    "15/06/2020",
]
_BAD_IDS = [None, "", "  ", "7.5", "7x", "1e3", "9" * 19, "\t7", "7\n", "٧"]
_FLAG_TEXTS = [
    None,
    None,
    "",
    "True",
    " yes ",
    "F",
    "maybe",
    "0",
    "1",
    "2",
    "3",
    "\ttrue",
]
_EVENT_TYPES = [
    "productView",
    "addToCart",
    "purchase",
    "purchase",
    "recommendationClick",
] * 3
_EVENT_TYPES += [None, "Purchase"]


def write_edge_case_dataset(folder: Path, seed: int = 0) -> str:
    rng = Random(seed)
    for table_name, (make_row, row_count) in {
        "sales_transactions": (_random_transaction, 700),
        "branches": (_random_branch, 20),
        "sales_agents": (_random_agent, 20),
        "drop_transactions": (_random_raw_transaction, 300),
        "drop_branches": (
            lambda rng: _random_raw_dimension_row(rng, BRANCHES.columns),
            40,
        ),
        "drop_agents": (lambda rng: _random_raw_dimension_row(rng, AGENTS.columns), 40),
        "chargebacks": (_random_chargeback, 40),
        "shop_events": (_random_event, 700),
    }.items():
        rows = [make_row(rng) for _ in range(row_count)]
        _write_table(folder, table_name, rows + rng.choices(rows, k=row_count // 10))
    _write_table(folder, "topic_messages", _random_messages(rng))
    _write_table(folder, "landing_records", _random_landing_records(rng))
    return str(folder)


def _write_table(folder: Path, name: str, rows: list[dict]) -> None:
    columns = {
        key: pa.array([row[key] for row in rows], _column_type(name, key))
        for key in rows[0]
    }
    pq.write_table(pa.table(columns), folder / f"{name}.parquet")


def _column_type(table: str, column: str) -> pa.DataType | None:
    return pa.string() if table.startswith("drop_") else _COLUMN_TYPES.get(column)


def _random_skewed_id(rng: Random, cardinality: int) -> int | None:
    """Return a skewed ID: a third are one hot key; a few are null, negative or over 32 bits."""
    base_id = rng.randrange(cardinality)
    return rng.choices(
        [1, base_id, None, -base_id, 2**40 + base_id % 2], [33, 55, 6, 3, 3]
    )[0]


def _random_lineage(rng: Random) -> dict:
    return {
        "load_date": rng.choice(_LOAD_DATES),
        "load_source": rng.choice(["s1", "s2"]),
    }


def _random_transaction(rng: Random) -> dict:
    lineage = _random_lineage(rng)
    # Reseed from a small range so that some rows are duplicates except for their lineage columns.
    rng = Random(rng.randrange(2000))
    time_of_day = rng.choice(["00:00", "12:00", "12:00", "23:59:59.999999"])
    customer_id = _random_skewed_id(rng, 12)
    return {
        "transaction_date": rng.choices(
            [utc(f"{rng.choice(_DAYS)} {time_of_day}"), utc("1969-12-31 23:00"), None],
            [90, 4, 6],
        )[0],
        "transaction_id": _random_skewed_id(rng, 600),
        "customer_id": customer_id,
        "customer_fname": rng.choice(_TEXTS),
        "cusomter_lname": rng.choice(_TEXTS),
        "cusomter_email": rng.choice(
            [None, " ", f" C{(customer_id or 0) // 3}@Example.com"]
        ),
        "sales_agent_id": _random_skewed_id(rng, 8),
        "branch_id": _random_skewed_id(rng, 3),
        "product_id": _random_skewed_id(rng, 9),
        "product_name": rng.choice(_PRODUCT_NAMES),
        "product_category": rng.choice([None, "", "Tea", "Tea", "tea", "Toys, Games"]),
        **{f"offer_{code}": rng.choice(_FLAGS) for code in range(1, 6)},
        "units": rng.choice([None, -1, 0, 1, 2, 3, 5, 2**31 - 1]),
        "unit_price": rng.choice(_PRICES),
        "is_online": rng.choice([None, False, True, True]),
        "payment_method": rng.choice([None, "", "Cash", "CASH "]),
        "shipping_address": (
            rng.choice(_ADDRESSES) if customer_id in (None, 1, 5) else None
        ),
        **lineage,
    }


def _random_branch(rng: Random) -> dict:
    return {
        "branch_id": _random_skewed_id(rng, 3),
        "location": rng.choice(_TEXTS),
        "establish_date": rng.choice(_DATE_TEXTS),
        "class": rng.choice([None, "", "A", "B", "a"]),
        **_random_lineage(rng),
    }


def _random_agent(rng: Random) -> dict:
    return {
        "sales_person_id": _random_skewed_id(rng, 7),
        "name": rng.choice(_TEXTS),
        "hire_date": rng.choice(_DATE_TEXTS),
        **_random_lineage(rng),
    }


def _random_drop_name(rng: Random) -> str:
    return rng.choice(["drop2", "drop10", "drop010", "batch 9", "notes", "drop11-old"])


def _random_id_string(rng: Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(_BAD_IDS)
    return rng.choice(["{}", "{}.0", "00{}", " {} ", "+{}", "-{}"]).format(
        rng.randrange(80)
    )


def _random_raw_dimension_row(rng: Random, columns: tuple[str, ...]) -> dict:
    values = {
        name: rng.choice(_DATE_TEXTS if "date" in name else _TEXTS) for name in columns
    }
    if rng.random() < 0.1:
        return {"drop_name": "drop10", **dict.fromkeys(columns)}
    return {
        "drop_name": _random_drop_name(rng),
        **values,
        columns[0]: _random_id_string(rng),
    }


def _random_raw_transaction(rng: Random) -> dict:
    prices = [
        None,
        "",
        "9.995",
        "-9.995",
        " 1.5 ",
        ".5",
        "5.",
        "1e2",
        "9,99",
        "$9",
        "NaN",
        "1e17",
    ]
    return {
        "drop_name": _random_drop_name(rng),
        **{name: rng.choice(_TEXTS) for name in TRANSACTIONS.columns},
        **{name: _random_id_string(rng) for name in TRANSACTIONS.ids},
        **{f"offer_{code}": rng.choice(_FLAG_TEXTS) for code in range(1, 6)},
        "transaction_date": rng.choice(_DATE_TEXTS),
        "units": rng.choice([None, "", "2", "2.0", "2.5", "-1", "two", "2147483648"]),
        "unit_price": rng.choice(prices),
        "is_online": rng.choice(_FLAG_TEXTS),
    }


def _random_chargeback(rng: Random) -> dict:
    return {
        "transaction_id": _random_skewed_id(rng, 600),
        "reported_date": rng.choice([None, *_LOAD_DATES]),
    }


def _random_event(rng: Random) -> dict:
    event_time = utc("2024-04-30 23:30") + timedelta(
        days=rng.choice([0, 1, 2, 7, 8, 9, 31]),
        minutes=10 * rng.randrange(9),
        microseconds=rng.choice([0, 0, 0, 1]),
    )
    source = rng.choice([None, "", "ads", "Search"])
    return {
        "event_type": rng.choice(_EVENT_TYPES),
        "customer_id": _random_skewed_id(rng, 5),
        "product_id": _random_skewed_id(rng, 14),
        "event_time": event_time if rng.random() < 0.95 else None,
        "metadata": rng.choice(
            [None, {"category": rng.choice(_TEXTS), "source": source}]
        ),
        "quantity": rng.choice([None, 1, 2, 2**31 - 1]),
        "total_amount": rng.choice(
            [None, 9.99, 0.1, -5.0, 1e9, math.nan, math.inf, -math.inf]
        ),
        "payment_method": rng.choice([None, "Cash"]),
        "recommended_product_id": _random_skewed_id(rng, 18),
        "algorithm": rng.choice([None, "content_based", "Content_Based"]),
    }


def _random_payload(rng: Random) -> bytes | None:
    times = [
        "2024-05-09T23:59:59",
        "2024-05-10T00:00:00",
        "2024-05-20T23:59:59.5",
        "2024-05-21",
    ]
    times += [
        "2024-05-10T01:00:00+02:00",
        "2024-05-15T23:59:00Z",
        "2024-05-15 23:58:59",
    ] * 2
    choices = {
        "eventType": [*_EVENT_TYPES, 5],
        "customerId": ["1", "007", 3, "-1", " 1", "9" * 19, None, True],
        "productId": ["1", "2", "99", 2.5, {"id": [1]}],
        "timestamp": [*times, "2024-02-30T00:00:00", "soon", "", "2024", 17, None],
        "metadata": [
            {},
            {"category": "Café", "source": 1},
            {"source": "a\nb"},
            None,
            "{}",
            [],
        ],
        "quantity": [1, 2, 2**31 - 1, 2**31 - 1, 2**31, 2.0, "2", None],
        "totalAmount": [9.99, 5, 1e3, -0.25, 16777217.0, "NaN", [1], None],
        "paymentMethod": ["Cash", "", None],
        "EventType": ["purchase"],
    }
    event = {
        field: rng.choice(choices[field]) for field in choices if rng.random() < 0.8
    }
    valid = json.dumps(event, ensure_ascii=rng.random() < 0.5).encode()
    malformed = [
        None,
        b"",
        b" \n",
        b"42",
        b"null",
        b"[" + valid + b"]",
        valid[:-1],
        valid + b" x",
    ]
    malformed += [
        valid + valid,
        valid.replace(b'"', b"'"),
        b'{"eventType": "\xff"}',
        b" " + valid,
    ]
    return valid if rng.random() < 0.8 else rng.choice(malformed)


def _random_messages(rng: Random) -> list[dict]:
    payloads = [_random_payload(rng) for _ in range(300)]
    payloads += rng.choices(payloads, k=60)
    broker_times = [
        utc("2024-05-10 00:01"),
        utc("2024-05-16 00:00"),
        utc("2024-05-21 00:00:00.25"),
    ]
    return [
        {
            "message_offset": 2**33 + index // 3,
            "partition_id": index % 3,
            "broker_time": rng.choice(broker_times),
            "payload": payload,
        }
        for index, payload in enumerate(payloads)
    ]


def _random_landing_records(rng: Random) -> list[dict]:
    paths = [
        "2023/day365/hour23",
        "2023/day365/hour24",
        "2024/day001/hour3",
        "2023/day366/hour1",
    ]
    paths += [
        "2024/day000/hour1",
        "2024/day001/hour25",
        "2024/day001/hour01",
        "2024/Day001/hour5",
    ]
    fields = [
        "",
        '""',
        "a",
        " a ",
        '"a,b"',
        '"a""b"',
        'a"b',
        "a\\",
        '"a\\"',
        '"a\nb"',
        "é",
    ]

    def random_csv_record() -> str:
        prefix = ",".join(rng.choices(fields, k=rng.choice([22, 22, 22, 22, 21, 23])))
        records = [
            f"{prefix},{last_field}"
            for last_field in ("z", '"z"', '"', '"open, quote', "")
        ]
        return rng.choice([*records, "", ",".join(TRANSACTIONS.landed_columns)])

    return [
        {
            "file_path": f"{rng.choice(paths)}/file{rng.randrange(2)}.csv",
            "record_no": record_no,
            "record_text": random_csv_record(),
        }
        for record_no in range(200)
    ]
