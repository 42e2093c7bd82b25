"""Edge-case tests for column expressions. The malformed headers, JSON and base64 are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from postroom.functions import text, vectors
from postroom.functions.json_text import with_json_object
from tests.support import collect_column, evaluate, create_df


def test_contains_pattern_supports_wildcards_without_escaping(spark):
    cases = {
        ("AXB@x.example", "a_b"): True,
        ("a😀b", "a_b"): True,
        ("x😀y", "😀_"): True,
        ("ab", "a_b"): False,
        ("a\nb", "a%b"): True,
        ("a\\xb", "a\\_b"): True,
        ("a_b", "a\\_b"): False,
        ("ab\\", "_\\"): True,
        ("abc", "a._"): False,
        (None, "%"): None,
    }
    actual = evaluate(
        spark,
        lambda pair: text.contains_pattern(pair[0], pair[1]),
        list(cases),
        "array<string>",
    )
    assert dict(zip(cases, actual)) == cases


def test_with_json_object_parses_only_a_single_complete_object(spark):
    valid = {
        '{"a": "x"}': "x",
        ' \n{"b": [{}], "a": "\\u00e9"}\t': "é",
        "{}": None,
        '{"A": "x"}': None,
    }
    invalid = [
        "",
        "null",
        "[]",
        '[{"a": "x"}]',
        '"a"',
        '{"a": "x", "b": "cu',
        '{"a": "x"} more',
        '{"a": "x"},{}',
    ]
    invalid += [
        "{'a': 'x'}",
        '{"a": "x",}',
        '{"a": "x"}}',
        '{"a": "x"}]}',
        '{"a": "x", "b": NaN}',
        '{"a": "x"',
        None,
    ]
    texts = [*valid, *invalid]
    df = create_df(
        spark,
        {"place": "int", "text": "string"},
        [{"place": i, "text": t} for i, t in enumerate(texts)],
    )
    parsed = collect_column(
        with_json_object(df, "read", col("text"), {"a": "string"}), "read", "place"
    )
    assert parsed == [{"a": value} for value in valid.values()] + [None] * len(invalid)
