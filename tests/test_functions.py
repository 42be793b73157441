"""Test column functions against plain Python references. The malformed documents are synthetic."""

import json
import random
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql.functions import col

from tallyflow.functions import geo, http, strict_json, times
from tallyflow.functions.amounts import parse_amount
from tallyflow.functions.text import (
    fold_spelling,
    is_blank,
    polynomial_hash,
    trim_controls,
)
from tallyflow.operators.frames import create_literal_df
from tallyflow.session import temporary_settings
from tests.sale_model import RawJsonNumber, strict_loads
from tests.support import collect_sorted_rows


def evaluate(spark, column_fn, texts):
    df = create_literal_df(spark, enumerate(texts), "id int, text string").repartition(
        2
    )
    return [
        value
        for _, value in collect_sorted_rows(df.select("id", column_fn(col("text"))))
    ]


def assert_outputs(spark, column_fn, cases):
    assert dict(zip(cases, evaluate(spark, column_fn, cases))) == cases


def generate_malformed_documents(count):
    rng = random.Random(1)
    valid_documents = [
        '{"a": 1.50, "b": "x\\"y\\u00e9", "c": null, "a": -0}',
        '{"a": {"b": [1e2, true, "z:"]}, "": "{}"}',
        '[{"a": false}, "[1]", 12, null, [[], {}]]',
        " [ ] ",
    ]
    for _ in range(count):
        text = rng.choice(valid_documents)
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(text) + 1)
            inserted = rng.choice(
                [*"\"{}[],:\\'0-e. \t\n\x0b", "", "NaN", ',{"end":"end"}]}']
            )
            text = text[:position] + inserted + text[position + rng.randrange(2) :]
        yield text


def test_only_strict_json_is_parsed(spark):
    texts = [
        *generate_malformed_documents(6_000),
        "",
        "null",
        '{},{"end":"end"}',
        '[],["end"]',
        "{} {}",
        None,
    ]
    object_flags = evaluate(
        spark, lambda text: strict_json.parse_object(text).isNotNull(), texts
    )
    array_flags = evaluate(
        spark, lambda text: strict_json.parse_array(text).isNotNull(), texts
    )
    for text, is_object, is_array in zip(texts, object_flags, array_flags):
        document = strict_loads(text)
        assert (is_object, is_array) == (
            type(document) is dict,
            type(document) is list,
        ), text


def test_json_values_round_trip(spark):
    texts = [
        text
        for text in generate_malformed_documents(3_000)
        if type(strict_loads(text)) is dict
    ]

    def extract_field_a(text):
        return strict_json.as_json(
            strict_json.get_member(strict_json.parse_object(text), "a")
        )

    for text, value in zip(texts, evaluate(spark, extract_field_a, texts)):
        assert strict_loads(value) == strict_loads(text).get("a"), text
    assert strict_loads("1.50") == RawJsonNumber("1.50")


def test_parses_long_escaped_string_without_truncation(spark):
    content = '\\"é' * 200_000

    def extract_field_a(text):
        return strict_json.as_text(
            strict_json.get_member(strict_json.parse_object(text), "a")
        )

    assert evaluate(spark, extract_field_a, [json.dumps({"a": content})]) == [content]


def test_parse_amount_with_and_without_ansi_mode(spark):
    cases = {
        ".5": Decimal("0.5"),
        "5.": Decimal(5),
        "+1e3": Decimal(1000),
        "-0.0000005": Decimal("-0.000001"),
        "999999999999.999999": Decimal("999999999999.999999"),
        "1e-999999999": Decimal(0),
        "0e99": Decimal(0),
        **dict.fromkeys(
            ["1e12", "1e999999999", "NaN", "1d", " 1", "1\n", "0x1", ".", "", "١"]
        ),
    }
    for ansi_enabled in ("true", "false"):
        with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi_enabled}):
            assert_outputs(spark, parse_amount, cases)


def test_parse_instant_requires_valid_iso_timestamp_with_offset(spark):
    noon = datetime(2026, 3, 6, 12, tzinfo=UTC)
    invalid = [
        "2026-03-06T12:00:00",
        "2026-03-06 12:00:00Z",
        "2026-02-30T12:00:00Z",
        "2026-03-06T25:00:00Z",
        "2026-03-06T12:00:00+99:00",
        "2026-03-06T12:00:00Z\n",
        "1772798400",
    ]
    cases = {
        "2026-03-06T12:00:00Z": noon,
        "2026-03-06T12:00Z": noon,
        "2026-03-06T09:00:00-03:00": noon,
        "2026-03-06T17:30:00+0530": noon,
        "2026-03-06T12:00:00.123456789Z": noon.replace(microsecond=123456),
        **dict.fromkeys(invalid),
    }
    assert_outputs(spark, times.parse_instant, cases)


def test_floor_div_rounds_toward_negative_infinity(spark):
    cases = {
        "-1": -1,
        "-1000": -1,
        "-1001": -2,
        "999": 0,
        str(2**62 + 1): (2**62 + 1) // 1000,
    }
    assert_outputs(
        spark, lambda text: times.floor_div(text.cast("bigint"), 1000), cases
    )


def test_text_functions(spark):
    assert_outputs(
        spark, is_blank, {"": True, " \t\x0b\r\n": True, "\xa0": False, " a": False}
    )
    assert_outputs(spark, trim_controls, {"\x00\t a b\x1f ": "a b", "\xa0é\t": "\xa0é"})
    assert_outputs(spark, fold_spelling, {" GRAVATAÍ ": "gravatai", "São\t": "sao\t"})
    hashes = {
        "anonymous": 2199155821,
        "42": 1662,
        "Gravataí": 170694303,
        "a\U0001f600": 1866116,
    }
    assert_outputs(spark, polynomial_hash, hashes)


def test_raw_cookie_returns_last_matching_value(spark):
    cases = {
        "a=1; userId=x ;b=2": "x",
        "userId=x; userId=y=z": "y=z",
        "userId=x; userId= ": "",
        "userId=x; userId": "x",
        "userId= a b\t": " a b",
        "xuserId=1; userid=2; userId =3; a=userId=4": "",
    }
    assert_outputs(spark, lambda header: http.raw_cookie(header, "userId"), cases)


def test_raw_parameter_returns_first_matching_value(spark):
    cases = {
        "/?a=1&userId=x=y&userId=z": "x=y",
        "/?userId=&userId=z": "",
        "/?userId&userId=z": "",
        "/?userIds=1&xuserId=2&userId=3#4": "3",
        "/?a=?userId=1": "",
        "/#?userId=1": "",
        "/?a#&userId=1": "",
        "/&userId=1": "",
    }
    assert_outputs(spark, lambda url: http.raw_parameter(url, "userId"), cases)


def test_percent_decode_leaves_malformed_values_unchanged(spark):
    malformed = ["50%", "%zz+a", "%C3+", "%+1", "%ED%A0%80", "%C3%EF%BF%BD"]
    unchanged = {text: text for text in malformed}
    decoded = {
        "%C3%a9%2B": "é+",
        "%EF%BF%BD": "\N{REPLACEMENT CHARACTER}",
        "%2541": "%41",
    }
    assert_outputs(spark, http.percent_decode, {**unchanged, **decoded, "a+b": "a+b"})
    assert_outputs(
        spark,
        lambda text: http.percent_decode(text, True),
        {**unchanged, **decoded, "a+b": "a b"},
    )


def test_shared_cache_lifetime_parses_cache_control(spark):
    cases = {
        "public, MAX-AGE=30": 30,
        "max-age=5,s-maxage=007x": 7,
        "max-age=, max-age=8": 8,
        "max-age=30, No-Store": 0,
        "x-max-age=99; max-age=3": 10,
        f"max-age={'9' * 400}": 2**31 - 1,
        "": 10,
        None: 10,
    }
    assert_outputs(spark, lambda header: http.shared_cache_lifetime(header, 10), cases)


def test_distance_handles_antimeridian_and_poles(spark):
    cases = [
        (0.0, 179.999, 0.0, -179.999, 222),
        (89.999, 0.0, 89.999, 180.0, 222),
        (10.0, 20.0, -10.0, -160.0, 20_015_087),
        (float("nan"), 0.0, 0.0, 0.0, None),
        (0.0, 0.0, 0.0, 181.0, None),
    ]
    df = create_literal_df(
        spark, cases, "a double, b double, c double, d double, metres bigint"
    )
    distance = geo.distance_m(geo.place("a", "b"), geo.place("c", "d"))
    assert all(
        expected == actual
        for expected, actual in collect_sorted_rows(df.select("metres", distance))
    )
