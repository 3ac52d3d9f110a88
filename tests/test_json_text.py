"""Test strict JSON parsing against Python's json module. All inputs are synthetic."""

import json
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when
from pyspark.sql.types import LongType, StringType, StructType

from motionlake.functions.json_text import (
    explode_fields,
    is_json_value,
    key_count,
    mask_values,
)
from motionlake.operators.codec import (
    column_names,
    decode,
    encode,
    payload_text,
    was_missing,
    was_not_text,
)
from motionlake.schema import READING_SCHEMA
from motionlake.session import create_inline_df
from tests.awkward import EDGE_CASE_TEXTS
from tests.comparing import assert_same_rows, to_tuples

TRICKY_TEXTS = [
    '{"gt":"first","gt":"last"}',
    '{"Index":1,"Index":"mistyped","x":2,"x":"mistyped"}',
    '{"Index":"mistyped","Index":3,"gt":"a","gt":null}',
    '{"gt":"a"}}',
    '{"gt":"a"}]',
    '{"gt":"a"},{"gt":"b"}',
    '{"gt":"a"},"x":1',
    '{"gt":"a",}',
    '{"gt":"bad \\q escape"}',
    '{"gt":"bad \\q}',
    '{"gt":"raw\ttab"}',
    '{"x":NaN}',
    '{"Index":01}',
    '{"Index":7.0,"x":100000000000000000000000}',
    '{"Place":{"a":1,"a":2},"gt":"walk","":":"}',
    '{"note":"\\":\\"","n":-0}',
    '{"a\\\\":"b\\\\","c\\" ":1e5,"d":1e999}',
    '{"gt":"}"}',
    '{"gt":"12","a:":",x","n":null,"m":-1.5E-7,"Index":8999999999999999999,"z":1.}',
    '{"gt":"true","a:":",x","n":null,"m":-1.5E-7,"Index":9223372036854775807,"z":-9}',
    '{"gt":true,"Index":9999999999999999999}',
    '{"gt":-1.5,"a":"\\u00e9\\n","b":"\\u00g9"}',
    '{"gt":"[","a":"x"{"b":2}',
    '{"a":nullx,"gt":"a"}',
    '{"gt":"a"} {"gt":"b"}',
    "1,2",
    "[1,]",
]


def _reject_constant(constant: str):
    raise ValueError(constant)


def _try_parse_json(text: str):
    try:
        return True, json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return False, None


def _json_type(value) -> str:
    if type(value) is int and not -(2**63) <= value < 2**63:
        return "big_integer"
    type_names = {
        bool: "boolean",
        str: "string",
        int: "integer",
        dict: "object",
        list: "array",
    }
    return "null" if value is None else type_names.get(type(value), "float")


def _expected_row(text: str) -> tuple:
    is_valid, value = _try_parse_json(text)
    if not isinstance(value, dict):
        return text, is_valid, False, None, False, None, None, None, None
    label, index, x = (value.get(key) for key in ("gt", "Index", "x"))
    is_non_string = _json_type(label) not in ("null", "string")
    return (
        text,
        True,
        True,
        (
            json.dumps(label, separators=(",", ":"), ensure_ascii=False)
            if is_non_string
            else label
        ),
        is_non_string,
        "gt" not in value,
        index if _json_type(index) == "integer" else None,
        float(x) if type(x) in (int, float) else None,
        len(value),
    )


def _expected_field_types(text: str) -> list[tuple]:
    _, value = _try_parse_json(text)
    members = value.items() if isinstance(value, dict) else []
    return [(text, key, _json_type(field_value)) for key, field_value in members]


def _assert_matches_python_json(spark, texts: list[str]) -> None:
    text = col("text")
    is_object = col("is_object")
    df = create_inline_df(spark, [(text,) for text in texts], "text string")
    actual = decode(df, "text", ["gt", "reading_index", "x"]).select(
        text,
        is_json_value(text),
        is_object,
        "gt",
        was_not_text("gt", "text"),
        when(is_object, was_missing("gt", "text")),
        "reading_index",
        "x",
        when(is_object, key_count(text)),
    )
    assert_same_rows(to_tuples(actual), map(_expected_row, texts))

    expected_types = [row for text in texts for row in _expected_field_types(text)]
    for column in ("text", "outline"):
        fields = explode_fields(df.withColumn("outline", mask_values(text)), column)
        assert_same_rows(
            to_tuples(fields.select("text", "field_name", "kind")), expected_types
        )


def test_parsing_matches_python_json_on_edge_cases(spark):
    _assert_matches_python_json(spark, EDGE_CASE_TEXTS + TRICKY_TEXTS)


def test_readings_with_same_structure_are_identical_after_masking(spark):
    texts = [
        '{"User":null,"Time":1707091200000000000,"gt":"v\\u00e9lo","x":-0.25}',
        '{"User":null,"Time":7,"gt":"","x":1.5E-4}',
    ]
    df = create_inline_df(spark, [(text,) for text in texts], "text string")
    masked_rows = to_tuples(df.select(mask_values(col("text"))).distinct())
    assert masked_rows == [('{"User":null,"Time":11,"gt":"11","x":1.1}',)]


_text_strategy = st.text(alphabet='ab"\\:,{}[] é', max_size=4)
_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(2**64), 2**64)
    | st.just(0.5)
    | _text_strategy,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(_text_strategy, children, max_size=2),
    max_leaves=4,
)
_object_strategy = st.dictionaries(
    st.sampled_from(["gt", "Index", "x", "GT"]) | _text_strategy, _values
)


@st.composite
def _corrupted_json(draw) -> str:
    text = json.dumps(draw(_object_strategy | _values), ensure_ascii=False)
    index = draw(st.integers(0, len(text)))
    return draw(st.sampled_from([text, text[:index], text[:index] + text[index + 1 :]]))


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(_corrupted_json(), min_size=40, max_size=40))
def test_parsing_matches_python_json_on_generated_inputs(spark, texts):
    _assert_matches_python_json(spark, texts)


def test_readings_round_trip_through_json(spark, as_readings, awkward_tables):
    boundary_row = {
        "creation_time": 2**63 - 1,
        "x": -math.inf,
        "y": 5e-324,
        "z": 0.1 + 0.2,
    }
    readings = as_readings([*awkward_tables["readings"], boundary_row])
    payloads = readings.select(encode().alias("payload"))
    for (payload,) in to_tuples(payloads):
        assert len(json.loads(payload, parse_constant=_reject_constant)) == 10
    decoded = decode(payloads, "payload", special_numbers=True).select(
        *READING_SCHEMA.names
    )
    assert (
        decoded.exceptAll(readings).isEmpty() and readings.exceptAll(decoded).isEmpty()
    )


@pytest.mark.parametrize(
    "payload", [b"", b" {broken ", "é".encode(), b"\xffa\xe9b\xf0\x9f"]
)
def test_payload_text_uses_replacement_characters_for_invalid_utf8(spark, payload):
    df = create_inline_df(spark, [(payload,)], "msg_value binary")
    assert df.select(payload_text()).first()[0] == payload.decode(errors="replace")


def test_keys_differing_only_in_case_map_to_separate_columns(spark):
    schema = (
        StructType()
        .add("GT", LongType())
        .add("gt", StringType())
        .add("a.b", LongType())
    )
    assert column_names(schema) == ["GT_", "gt", "a_b"]
    df = create_inline_df(spark, [('{"gt":"sit","GT":1,"a.b":2}',)], "text string")
    assert decode(df, "text", schema=schema).first()[2:] == (1, "sit", 2)
