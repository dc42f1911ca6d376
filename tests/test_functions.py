"""Tests for number, timestamp and JSON parsing. The malformed inputs are synthetic."""

import math
from datetime import UTC, datetime

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import rows
from tickloom.functions.columns import explode_range
from tickloom.functions.documents import (
    bare_number_rows,
    is_json,
    number_rows,
    with_json_object,
)
from tickloom.functions.numbers import floor_div, parse_number
from tickloom.functions.times import iso_text, parse_instant, utc_date
from tickloom.sources.tables import create_local_df

few_examples = settings(
    max_examples=5, deadline=None, derandomize=True, phases=[Phase.generate]
)


def apply_column_function(spark, func, values, data_type="string"):
    df = create_local_df(
        spark, list(enumerate(values)), f"place int, value {data_type}"
    )
    result_df = df.select("place", func(F.col("value")).alias("result"))
    return [result for _, result in rows(result_df)]


def test_parse_number_accepts_decimal_strings(spark):
    cases = {
        "1.5": 1.5,
        " 2 ": 2,
        "+3.": 3,
        "-.5": -0.5,
        "1E2": 100,
        "1e-999": 0,
        "007": 7,
    }
    assert apply_column_function(spark, parse_number, cases) == list(cases.values())


def test_parse_number_returns_null_for_invalid_strings(spark):
    texts = [
        None,
        "",
        ".",
        "1d",
        "1f",
        "0x1p3",
        "1_000",
        "1,5",
        "NaN",
        "inf",
        "1e999",
        "-1e999",
    ]
    texts += ["٣", "5\n", "1 2", "e5", "9" * 100_000 + "x"]
    assert apply_column_function(spark, parse_number, texts) == [None] * len(texts)


@few_examples
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=50))
def test_parse_number_round_trips_finite_doubles(spark, values):
    assert apply_column_function(spark, parse_number, list(map(repr, values))) == values


def test_parse_instant_truncates_to_microseconds_and_applies_offsets(spark):
    cases = {
        "2024-01-01T00:00:01.123456789Z": datetime(2024, 1, 1, 0, 0, 1, 123456, UTC),
        "2024-01-01t05:30:00+05:30": datetime(2024, 1, 1, tzinfo=UTC),
        "2024-01-01T23:59:00+23:59": datetime(2024, 1, 1, tzinfo=UTC),
        "2023-12-31T04:30:00-19:30": datetime(2024, 1, 1, tzinfo=UTC),
    }
    assert apply_column_function(spark, parse_instant, cases) == list(cases.values())


def test_parse_instant_returns_null_for_partial_or_invalid_timestamps(spark):
    texts = [
        None,
        "",
        "2026",
        "2024-01-01",
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00Z",
    ]
    texts += [
        "2023-02-29T00:00:00Z",
        "2024-01-01T24:00:00Z",
        "2024-01-01T00:00:00+24:00",
    ]
    assert apply_column_function(spark, parse_instant, texts) == [None] * len(texts)


@few_examples
@given(st.lists(st.datetimes(timezones=st.just(UTC)), min_size=30))
def test_iso_text_and_utc_date_ignore_session_time_zone(spark, times):
    # This wall-clock time falls in a DST gap in the session time zone.
    times = [*times, datetime(2024, 3, 10, 2, 30, tzinfo=UTC)]
    assert apply_column_function(spark, iso_text, times, "timestamp") == [
        time.isoformat() for time in times
    ]
    assert apply_column_function(spark, utc_date, times, "timestamp") == [
        time.date() for time in times
    ]


def test_floor_division_is_exact_for_large_and_negative_numbers(spark):
    values = [-7, -6, -1, 0, 5, 2**62 + 1]
    assert apply_column_function(
        spark, lambda v: floor_div(v, 3), values, "bigint"
    ) == [v // 3 for v in values]


def test_is_json_accepts_exactly_one_value_of_any_type(spark):
    valid = [
        "{}",
        " [1] \r",
        "null",
        "0",
        '"x"',
        '{"closed": 1, "error": "x"}',
        '{"a": NaN}',
    ]
    invalid = [
        None,
        "",
        " ",
        "<html>",
        "{'a': 1}",
        '{"a": 1',
        "{}{}",
        "{}}",
        "1 2",
        "01",
        "[1,]",
    ]
    invalid += ['1,"x":2', '[[1,2]],"a":[1]', '{},"closed":true}', "[1],[2]"]
    assert apply_column_function(spark, is_json, valid + invalid) == [True] * len(
        valid
    ) + [False] * len(invalid)


def test_json_object_with_trailing_keys_parses_to_null(spark):
    df = create_local_df(
        spark, [('{"b": {}, "a": 1}',), ('{"a": 1} ,"b": {}',)], "text string"
    )
    assert rows(with_json_object(df, "text", "a int", "parsed"), "parsed.a") == [
        (None,),
        (1,),
    ]


def test_number_rows_nulls_only_invalid_cells_and_elements(spark):
    texts = [
        "[[1, 2.5], null]",
        '[[1, "2.5"], {"a": 1}, [true, "x"], "[1]"]',
        "[[1e999]]",
    ]
    texts.append('[{"a": 1, "a": 2}, [3]]')
    assert apply_column_function(spark, number_rows, texts) == [
        [[1, 2.5], None],
        [[1, 2.5], None, [None, None], None],
        [[math.inf]],
        [None, [3]],
    ]


def test_bare_number_rows_handles_quoted_and_invalid_cells(spark):
    texts = [
        '[[1, "2.5"], ["1e2", "n/a"]]',
        '[{"a": "}"}, "[1]", [3]]',
        r'[["x\"1", "7"]]',
    ]
    assert apply_column_function(spark, bare_number_rows, texts) == [
        [[1, 2.5], [100, None]],
        [None, None, [3]],
        [[None, 7]],
    ]


def test_number_rows_parses_nonstandard_decimal_formats(spark):
    texts = [
        '[[" +1.", "007", "-.5", "1d", "4"]]',
        r'[["\u0031", "2"]]',
        '["5", ["6", {"7": 8}]]',
    ]
    assert apply_column_function(spark, number_rows, texts) == [
        [[1, 7, -0.5, None, 4]],
        [[1, 2]],
        [None, [6, None]],
    ]


def test_explode_range_emits_every_index_for_any_length(spark):
    counts_df = create_local_df(
        spark, [(n,) for n in (-1, 0, 1, 4096, 4097, 10_000)], "n int"
    )
    exploded_df = explode_range(counts_df, F.col("n"), "i")
    stats_df = exploded_df.groupBy("n").agg(F.count_distinct("i"), F.max("i"))
    assert sorted(map(tuple, stats_df.collect())) == [
        (n, n, n - 1) for n in (1, 4096, 4097, 10_000)
    ]
