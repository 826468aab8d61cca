"""Unit tests for column functions."""

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, parse_json, to_json
from pyspark.sql.types import DoubleType, LongType

from jamflow.functions import geometry, json_text, names, times, values
from tests.tables import make_polyline


def assert_cases(spark, column_fn, cases, input_type="string"):
    """Assert that ``column_fn`` maps each key of ``cases`` to its value."""
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"value {input_type}"
    )
    assert dict(input_df.select("value", column_fn(col("value"))).collect()) == cases


def test_parse_timestamp_accepts_only_complete_valid_timestamps(spark, like_a_cluster):
    cases = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-02-29T23:59:59.000001": datetime(2024, 2, 29, 23, 59, 59, 1),
        "2024-01-01 00:00:00.5": datetime(2024, 1, 1, 0, 0, 0, 500_000),
    }
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01",
        "2024-01-01 00:00",
        "2024-01-01 23:59:60",
    ]
    invalid += [
        "2024-01-01 00:00:00+01:00",
        " 2024-01-01 00:00:00",
        "0000-01-01 00:00:00",
        None,
    ]
    assert_cases(spark, times.parse_timestamp, cases | dict.fromkeys(invalid))


def test_parse_timestamp_with_custom_format(spark, like_a_cluster):
    cases = {
        "10/03/2024 02.30": datetime(2024, 3, 10, 2, 30),
        "2024-03-10 02:30:00": None,
    }
    assert_cases(
        spark, lambda text: times.parse_timestamp(text, "dd/MM/yyyy HH.mm"), cases
    )


def test_token_time_parses_first_fourteen_digits(spark):
    expected = datetime(2024, 1, 8, 8, 54, 59)
    tokens = ["2024-01-08_085459", "2024-01-08 08:54:59+0000", "x20240108085459 (1)"]
    cases = dict.fromkeys(tokens, expected)
    assert_cases(
        spark,
        times.token_time,
        cases | dict.fromkeys(["2024-01-08_0854", "20241308085459", ""]),
    )


def test_timestamp_arithmetic_ignores_session_time_zone(spark, like_a_cluster):
    in_dst_gap = datetime(2024, 3, 10, 2, 44, 59, 999_999)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 5)
    expected_seconds = {
        datetime(2024, 1, 1, 0, 0, 0, 500_000): 1704067200.5,
        in_dst_gap: 1710038699.999999,
    }
    assert_cases(spark, times.epoch_seconds, expected_seconds, "timestamp_ntz")
    assert_cases(
        spark,
        times.epoch_micros,
        {in_dst_gap: 1710038699999999, pre_epoch: -999_995},
        "timestamp_ntz",
    )
    expected_buckets = {
        in_dst_gap: datetime(2024, 3, 10, 2, 30),
        pre_epoch: datetime(1969, 12, 31, 23, 45),
    }

    def floor_to_quarter_hour(timestamp):
        return times.time_bucket_start(times.time_bucket(timestamp, 900), 900)

    assert_cases(spark, floor_to_quarter_hour, expected_buckets, "timestamp_ntz")


def test_file_name_token(spark):
    cases = {
        "c00a_2024-01-08 08:54:59.json": "2024-01-08 08:54:59",
        "😀00a_é.json": "é",
    }
    assert_cases(
        spark, names.file_name_token, cases | {"c00a_.json": "", "a.json": "", "": ""}
    )


def test_in_tree(spark):
    unmatched = [
        "2024/a.json",
        "2024/01/x/a.json",
        "2024/01/a.JSON",
        "2024/01/a.json.tmp",
    ]
    assert_cases(
        spark, names.in_tree, {"2024/01/a.json": True} | dict.fromkeys(unmatched, False)
    )


def test_matches_globs(spark):
    patterns = ["*/0[12]/?.json", "old/[!a-c]*", "a+(1).json"]
    matched = ["2024/01/a.json", "/02/é.json", "old/d", "a+(1).json"]
    unmatched = [
        "2024/03/a.json",
        "x/2024/01/a.json",
        "2024/01/axjson",
        "old/b",
        "old/d/e",
        "OLD/d",
    ]
    cases = dict.fromkeys(matched, True) | dict.fromkeys(unmatched, False)
    assert_cases(spark, lambda path: names.matches_globs(path, patterns), cases)


def test_parse_number(spark):
    long_cases = {"3": 3, "0.0": 0, "3.0": 3, "-1": -1, "1e3": 1000}
    long_cases["9007199254740993.0"] = 9007199254740993
    invalid_long_cases = dict.fromkeys(
        ["3.5", "1e-30", "x", "NONE", "99999999999999999999", "3d", None]
    )
    assert_cases(
        spark,
        lambda text: values.parse_number(text, LongType()),
        long_cases | invalid_long_cases,
    )
    double_cases = {
        "1.8777777777777778": 1.8777777777777778,
        "-inf": -math.inf,
        "1e-05": 1e-5,
        "3d": None,
    }
    assert_cases(
        spark, lambda text: values.parse_number(text, DoubleType()), double_cases
    )


@pytest.mark.parametrize(
    "accepts",
    [json_text.is_object, lambda text: json_text.parse_object(text).isNotNull()],
)
def test_accepts_exactly_one_json_object(spark, accepts):
    valid = [
        "{}",
        ' \r\n{"a": [1, {"b": null}]}\t',
        '{"a": 1, "a": 2}',
        '{"seal": 1, "error": 2}',
    ]
    # Synthetic, deliberately invalid inputs.
    invalid = ["", "null", "[{}]", "{} x", "{}{}", "{},{}", "{}}"]
    invalid += ['{},"seal":0}', '{},"b":{}', '{"a":1,}']
    invalid += [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "\t"}',
        '{"a": tru}',
        '{"a": [1}',
        '{"a"',
    ]
    invalid += ["{}]", "{}],[{}", '{}],"b":[{}']
    assert_cases(
        spark, accepts, dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    )


def test_json_types(spark):
    cases = {'"12"': "string", "12": "number", "1.5e30": "number", "false": "boolean"}
    cases |= {"[]": "array", '{"a": [1]}': "object", "null": "null", '"null"': "string"}
    assert_cases(spark, lambda text: json_text.json_type(parse_json(text)), cases)


def test_parse_polyline(spark):
    cases = {
        "[{'x': 1.5, 'y': None}, None]": '[{"x":1.5},null]',
        '[{"y": 2}]': '[{"y":2.0}]',
        "[]": "[]",
    }
    invalid_cases = dict.fromkeys(["[{'x': 1", "{'x': 1}", "[] []", "NONE", None])
    assert_cases(
        spark,
        lambda text: to_json(json_text.parse_polyline(text)),
        cases | invalid_cases,
    )


def test_extract_endpoints(spark):
    lines = [
        make_polyline((1.0, 2.0), (3.0, 4.0), (5.0, 6.0)),
        make_polyline((7.0, 8.0)),
        [],
        None,
    ]
    df = spark.createDataFrame(
        [(line,) for line in lines], "line array<struct<x:double,y:double>>"
    )
    endpoints = df.select(*geometry.extract_endpoints("line").values()).collect()
    assert endpoints == [(1, 2, 5, 6), (7, 8, 7, 8), (None,) * 4, (None,) * 4]


def test_haversine_distance_across_antimeridian(spark):
    metres = geometry.haversine_metres(*map(lit, (179.5, 0.0, -179.5, 0.0)))
    assert spark.range(1).select(metres).first()[0] == pytest.approx(
        6_371_000 * math.pi / 180
    )
