"""Test the sales parsers against the `sale_model` reference. All malformed input is synthetic."""

import random
from decimal import Decimal

import pytest

from tallyflow.operators.frames import create_literal_df
from tallyflow.sales import csv_lines, feed_rules
from tallyflow.sales.events import (
    SALE_COLUMNS,
    decode_events,
    encode_events,
    fill_missing_keys,
)
from tallyflow.sales.json_arrays import parse_json_files
from tallyflow.sales.records import (
    SALE_VALUE_COLUMNS,
    filter_rejects,
    filter_valid_sales,
)
from tests import sale_model
from tests.support import at, sort_rows, collect_sorted_rows, table

JSON_VALUES = [
    *[
        '"Ana"',
        '" a\\"b "',
        '""',
        '" \\t"',
        '"null"',
        '"true"',
        '"{}"',
        '":x:"',
        '"\\u00e9😀"',
    ],
    *[
        "1.50",
        "-0",
        "1E2",
        '"2.5"',
        '".5"',
        "1e12",
        "123456789012.3456785",
        "true",
        "false",
    ],
    *[
        "null",
        "[]",
        '{"net": 1}',
        '"2026-03-06T09:00:00-03:00"',
        '"2026-03-06T12:00:00"',
    ],
]
CSV_FIELDS = ["a", "", " ", "\tb ", '"x', "é|😀", "2026-03-06T12:00:00.5Z"]
CSV_AMOUNTS = ["10", " -2.5 ", ".5", "5.", "1e3", "0.0000005"] * 4 + [
    "abc",
    "",
    "NaN",
    "1e12",
]


@pytest.fixture
def rng():
    return random.Random(2)


def generate_json_record(rng):
    if rng.random() < 0.1:
        return rng.choice(JSON_VALUES)
    if rng.random() < 0.3:
        values = [rng.choice(JSON_VALUES[:9]) for _ in sale_model.FIELDS]
        values[3] = rng.choice(["12.50", "-0", "0.0000005", "1000000000000"])
        return (
            "{"
            + ",".join(f'"{n}":{v}' for n, v in zip(sale_model.FIELDS, values))
            + "}"
        )
    names = rng.choices(
        [*sale_model.FIELDS * 4, "City", "\\u0063ity"], k=rng.randrange(7)
    )
    return (
        "{" + ", ".join(f'"{name}": {rng.choice(JSON_VALUES)}' for name in names) + "}"
    )


def generate_json_document(rng):
    text = (
        "[\n"
        + ",\n".join(generate_json_record(rng) for _ in range(rng.randrange(6)))
        + "]"
    )
    return rng.choice(
        [text] * 10
        + [text[:-1], text + "x", "\ufeff" + text, "", generate_json_record(rng)]
    )


def generate_csv_document(rng):
    def generate_line():
        fields = rng.choices(CSV_FIELDS, k=7)
        fields[3] = rng.choice(CSV_AMOUNTS)
        return ",".join(fields[: rng.choice([0, 4, 5, 6, 6, 7])]) + rng.choice(
            ["\n", "\r", "\r\n"]
        )

    text = "".join(generate_line() for _ in range(rng.randrange(9)))
    return rng.choice([text, text.rstrip("\r\n")])


def inbox(spark, contents):
    files = [
        {
            "file_id": n,
            "file_name": f"file{n}",
            "modified_at": at(n),
            "content": content,
        }
        for n, content in enumerate(contents)
    ]
    return table(spark, "inbox_files", files).repartition(2)


def test_csv_lines_are_accepted_or_rejected_exactly_once(spark, rng):
    contents = [generate_csv_document(rng) for _ in range(400)]
    expected = [
        (f"file{n}", *line)
        for n, c in enumerate(contents)
        for line in sale_model.read_csv(c)
    ]
    records = csv_lines.parse_csv_records(inbox(spark, contents))

    valid_rows = collect_sorted_rows(
        filter_valid_sales(records),
        "origin",
        "record_no",
        "given_id",
        *SALE_VALUE_COLUMNS,
    )
    assert valid_rows == sort_rows(
        (name, line_no, *sale) for name, line_no, reason, sale in expected if not reason
    )
    rejects = filter_rejects(records).filter("reason != 'no_records'").drop("channel")
    assert collect_sorted_rows(rejects) == sort_rows(
        line for line in expected if line[2]
    )
    assert records.select("origin").distinct().count() == len(contents)


def test_salvage_recovers_only_valid_lines_after_bad_amount(spark):
    content = "header\na,X,P,1,t\nb,X,P,abc,t\nc,X,P,3,t\nshort\nd,X,P,NaN,t\n,X,P,5,t"
    recovered = csv_lines.salvage(csv_lines.parse_csv_records(inbox(spark, [content])))
    assert collect_sorted_rows(recovered, "record_no", "given_id", "amount") == [
        (4, "c", 3),
        (7, None, 5),
    ]


def test_generated_ids_are_unique_and_deterministic(spark):
    files = inbox(spark, ["header\n,X,P,10,t\n,X,P,10,t"] * 2)
    ids = collect_sorted_rows(csv_lines.parse_csv_records(files), "sale_id")
    assert len(set(ids)) == 4
    assert ids == collect_sorted_rows(
        csv_lines.parse_csv_records(files.repartition(5)), "sale_id"
    )


def test_json_parsing_matches_reference_model(spark, rng):
    contents = [generate_json_document(rng) for _ in range(500)]
    expected = []
    for n, document in enumerate(map(sale_model.strict_loads, contents)):
        for element_no, element in enumerate(
            document if type(document) is list else [], start=1
        ):
            record, values = sale_model.read_element(element, at(n), "FS")
            if values[2] is not None:
                given_id = sale_model.optional_text(record, "saleId")
                expected.append((f"file{n}", element_no, given_id, *values))

    sales = filter_valid_sales(parse_json_files(inbox(spark, contents)))
    assert collect_sorted_rows(
        sales, "origin", "record_no", "given_id", *SALE_VALUE_COLUMNS
    ) == sort_rows(expected)


def test_json_rejects_preserve_raw_text(spark):
    records = parse_json_files(inbox(spark, ['[{"amount": 1e12}]', "[1,", "[]"]))
    assert collect_sorted_rows(
        filter_rejects(records), "origin", "record_no", "reason", "raw"
    ) == [
        ("file0", 1, "amount_range", '{"amount":1e12}'),
        ("file1", 0, "not_array", "[1,"),
        ("file2", 0, "no_records", "[]"),
    ]


def test_feed_deduplication_keeps_first_valid_record_per_id(spark, rng):
    statuses = [200, 200, 200, 299, 300, 500, None]
    polls = [
        dict(
            poll_id=n,
            polled_at=at(n),
            status=rng.choice(statuses),
            body=generate_json_document(rng),
        )
        for n in range(-20, 400)
    ]
    first_record_by_id = {}
    for poll in polls:
        body = (
            sale_model.strict_loads(poll["body"])
            if poll["status"] in (200, 299)
            else None
        )
        for element_no, element in enumerate(
            body if type(body) is list else [], start=1
        ):
            record, values = sale_model.read_element(element, poll["polled_at"], "WS")
            sale_id = sale_model.as_text(record.get("saleId", ""))
            if sale_id.strip() and values[2] is not None:
                first_record_by_id.setdefault(
                    sale_id, (sale_id, str(poll["poll_id"]), element_no, *values)
                )

    sales = filter_valid_sales(
        feed_rules.get_deduplicated_records(
            table(spark, "feed_polls", polls).repartition(2)
        )
    )
    actual = collect_sorted_rows(
        sales, "sale_id", "origin", "record_no", *SALE_VALUE_COLUMNS
    )
    assert actual == sort_rows(first_record_by_id.values())


def test_event_decoding_matches_reference_model(spark, rng):
    suffixes = [""] * 12 + [" ", "x", "}", ",{}"]
    values = [
        None,
        *(generate_json_record(rng) + rng.choice(suffixes) for _ in range(4_000)),
    ]
    events = [{"log_offset": n, "event_value": value} for n, value in enumerate(values)]
    decoded = fill_missing_keys(
        decode_events(table(spark, "sales_log", events).repartition(2))
    )
    expected = [(n, *sale_model.decode(value)) for n, value in enumerate(values)]
    assert (
        collect_sorted_rows(decoded, "log_offset", "verdict", *SALE_COLUMNS) == expected
    )


def test_event_encoding_round_trip(spark):
    texts = [
        "plain",
        "",
        "null",
        ' "quoted" \\ ',
        "a|b,c:d",
        "é😀",
        "\x00\n",
        '","city":"',
    ]
    times = [at(0.000001), None]
    sales = [
        (t, t, t, Decimal("-999999999999.999999"), time, t)
        for t in texts
        for time in times
    ]
    schema = """
        sale_id string, city string, salesman string, amount decimal(18,6), event_time timestamp,
        source string"""
    decoded = decode_events(encode_events(create_literal_df(spark, sales, schema)))
    assert collect_sorted_rows(decoded, *SALE_COLUMNS) == sort_rows(sales)
