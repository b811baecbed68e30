"""Test the text parsers with examples and against pure-Python reference implementations."""

import itertools
import math
import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from embergrid.functions.sql import register_functions
from embergrid.operators.cells import cell_counts
from embergrid.operators.parsing import (
    clean_points,
    parse_events,
    parse_number,
    parse_points,
    parse_times,
    parse_zones,
)
from embergrid.sources.scratch import create_local_dataframe
from tests.awkward import EDGE_CASE_POINTS, EDGE_CASE_RECTANGLES, EDGE_CASE_TIMESTAMPS
from tests.support import collect_rows, create_texts_df

WHITESPACE_CHARS = " \t\n\v\f\r"


def number_by_the_rules(text):
    text = text.strip(WHITESPACE_CHARS)
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return float(text) if math.isfinite(float(text)) else None
    return None


def reference_parse_numbers(text, count):
    numbers = tuple(map(number_by_the_rules, (text or "").split(",")[:count]))
    return numbers if len(numbers) == count and None not in numbers else (None,) * count


def reference_parse_point(text):
    return reference_parse_numbers(re.sub("[()]", "", text or ""), 2)


def reference_parse_timestamp(text):
    pattern = r"(\d{4})-(\d\d?)-(\d\d?) (\d\d?):(\d\d?):(\d\d?)(?:\.\d+)?"
    match = re.fullmatch(pattern, (text or "").strip(WHITESPACE_CHARS), re.ASCII)
    try:
        return datetime(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def test_parse_number_matches_reference_on_short_strings(spark):
    alphabet = "01-+.exXpdf \x00"
    texts = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    texts += [
        "0x1p3",
        "-0X1P3",
        "1e400",
        "1e-400",
        "NaN",
        "inf",
        "1_000",
        "１２",
        "1١",
        "1 ",
    ]
    parsed_df = parse_number(
        create_texts_df(spark, "text", texts), "text", "value", "null"
    )
    assert dict(collect_rows(parsed_df)) == {
        text: number_by_the_rules(text) for text in texts
    }


def test_parse_times_matches_reference_on_corrupted_timestamps(spark):
    valid = "2012-02-29 13:05:09"
    replacements = "06-+:. TZ\x00"
    texts = set(EDGE_CASE_TIMESTAMPS) | {
        "0000-01-01 00:00:00",
        "2012-01-01 23:59:60",
        "2012-01-01 10:00:00.",
    }
    for i, j in itertools.combinations(range(len(valid)), 2):
        for a, b in itertools.product(
            [*replacements, "", valid[i]], [*replacements, "", valid[j]]
        ):
            texts.add(valid[:i] + a + valid[i + 1 : j] + b + valid[j + 1 :])
    parsed_df = parse_times(
        create_texts_df(spark, "pickup_time", texts), on_error="null"
    )
    assert dict(collect_rows(parsed_df)) == {
        text: reference_parse_timestamp(text) for text in texts
    }


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("(),,0123456789.-e ", max_size=12), min_size=30, max_size=60))
def test_parse_points_matches_reference(spark, texts):
    texts += EDGE_CASE_POINTS
    parsed_df = parse_points(
        create_texts_df(spark, "pickup_point", texts), on_error="null"
    )
    assert collect_rows(parsed_df) == [
        (text, *reference_parse_point(text)) for text in texts
    ]


def test_parse_zones_matches_reference_and_preserves_corner_order(spark):
    parsed_df = parse_zones(
        create_texts_df(spark, "rectangle", EDGE_CASE_RECTANGLES), on_error="null"
    )
    assert collect_rows(parsed_df) == [
        (text, *reference_parse_numbers(text, 4)) for text in EDGE_CASE_RECTANGLES
    ]


def test_clean_points_removes_only_parentheses(spark):
    cleaned_df = clean_points(
        create_texts_df(spark, "pickup_point", ["(( 1 ,2),x) ", None])
    )
    assert [row.point for row in cleaned_df.collect()] == [" 1 ,2,x ", None]


def test_drop_policy_removes_only_malformed_rows(spark):
    raw_df = create_texts_df(spark, "pickup_point", ["(1,2)", "(1)", None, "(1,4e999)"])
    assert collect_rows(parse_points(raw_df, on_error="drop")) == [("(1,2)", 1.0, 2.0)]


def test_supports_special_characters_in_column_names(spark):
    raw_df = create_local_dataframe(
        spark, [("(1,2)", 7)], "`from point` string, `a.b` int"
    )
    assert collect_rows(parse_points(raw_df, "from point")) == [("(1,2)", 7, 1.0, 2.0)]


@pytest.mark.parametrize(
    "point, time, complaint",
    [
        ("(a,b)", "2012-01-05 10:00:00", r"Malformed point in pickup_point: \(a,b\)"),
        (None, "2012-01-05 10:00:00", "Malformed point in pickup_point: null"),
        ("(-74,4e999)", "2012-01-05 10:00:00", "Malformed point"),
        (
            "(-74,40.7)",
            "2012-02-30 10:00:00",
            "Malformed time in pickup_time: 2012-02-30",
        ),
        ("(0,0)", "soon", "Malformed time in pickup_time: soon"),
    ],
)
def test_strict_parsing_fails_even_on_rows_filtered_downstream(
    spark, point, time, complaint
):
    trips_df = create_local_dataframe(
        spark, [(point, time)], "pickup_point string, pickup_time string"
    )
    with pytest.raises(PySparkException, match=complaint):
        cell_counts(parse_events(trips_df)).collect()


def test_rejects_unknown_error_policy(spark):
    with pytest.raises(ValueError, match="on_error"):
        parse_points(create_texts_df(spark, "pickup_point", []), on_error="ignore")


def test_sql_functions_do_not_shadow_builtins(spark):
    session = spark.newSession()
    builtin_names = {
        row.function for row in session.sql("SHOW SYSTEM FUNCTIONS").collect()
    }
    assert not builtin_names & set(register_functions(session))


def test_sql_functions_compute_cells_containment_and_gi_star(spark):
    session = spark.newSession()
    register_functions(session)
    row = session.sql("""
        SELECT point_text('(1, 2)'), cell_x('(-73.985,40.76)'), cell_y('(-73.985,40.76)'),
               cell_z('2009-1-5 1:2:3'), cell_x('(1,NaN)'), rect_contains('0,0,2,2', '(2,0)'),
               rect_contains('3,3,1,1', '(2,2)'),
               gi_star(12, 3, 48, 0.25, 0), gi_star(5, 1, 2, 1, 2)
        """).first()
    assert tuple(row) == ("1, 2", -7399, 4075, 5, None, True, False, None, 2.0)
