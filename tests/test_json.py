"""Test strict JSON parsing against a Python reference parser. The malformed documents are synthetic."""

import json
import random

import pytest
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructType

from instar.functions.evaluation import evaluate_once
from instar.functions.json import (
    is_json_array,
    is_object,
    get_json_field_types,
    parse_json_array,
    parse_json_object,
)
from instar.operators.constraints import coerce_lists
from instar.plans.refresh import run_setup
from instar.plans.silver import run_silver
from instar.queries import bronze, silver
from instar.schemas import DOCUMENT_SCHEMA
from instar.sinks.layers import Layer
from tests.awkward import INVALID_DOCUMENTS
from tests.helpers import timestamp_at, to_multiset, create_df, to_tuples, write_tables

SAMPLE_VALUES = [None, True, 0, -5, 2**63 - 1, 2**63, 2.5, 2.0, 12345678.5]
SAMPLE_VALUES += ["", "1|", "|", "7", "true", "[x", 'é"\t\\', [], [1], {}, {"id": 3}]


def random_value(rng, data_type):
    if rng.random() < 0.05:
        return rng.choice(SAMPLE_VALUES)
    if isinstance(data_type, StructType):
        fields = rng.sample(data_type.fields, rng.randint(0, len(data_type)))
        return {field.name: random_value(rng, field.dataType) for field in fields}
    if isinstance(data_type, ArrayType):
        return [
            random_value(rng, data_type.elementType) for _ in range(rng.randint(0, 2))
        ]
    return {LongType(): 12, StringType(): "text", BooleanType(): False}[data_type]


def corrupt_text(rng, text):
    position = rng.randrange(len(text) + 1)
    head = text[:position]
    extra_char = rng.choice('{}[],:"x \t')
    tail = text[position:]
    return rng.choice([head, tail, head + tail[1:], head + extra_char + tail])


def load(text):
    """Parse JSON, or return None if invalid. Unpaired surrogates have no UTF-8 encoding, so they become "?"."""
    try:
        return json.loads(
            json.dumps(json.loads(text), ensure_ascii=False).encode(errors="replace")
        )
    except (TypeError, ValueError):
        return None


def coerce_to_type(value, data_type, type_mismatches):
    if isinstance(data_type, StringType) and type(value) in (str, int, float):
        return str(value)
    if isinstance(data_type, StructType) and isinstance(value, dict):
        return tuple(
            coerce_to_type(value.get(field.name), field.dataType, type_mismatches)
            for field in data_type
        )
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        return tuple(
            coerce_to_type(element, data_type.elementType, type_mismatches)
            for element in value
        )
    if (
        isinstance(data_type, LongType)
        and type(value) is int
        and -(2**63) <= value < 2**63
    ):
        return value
    if value is None or (isinstance(data_type, BooleanType) and type(value) is bool):
        return value
    type_mismatches.append(value)
    return None


def expected_parse_result(text):
    value, type_mismatches = load(text), []
    return (
        (
            *coerce_to_type(value, DOCUMENT_SCHEMA, type_mismatches),
            bool(type_mismatches),
        )
        if isinstance(value, dict)
        else None
    )


def test_parse_json_object_matches_reference_parser(spark):
    rng = random.Random(1)
    valid_texts = [json.dumps(random_value(rng, DOCUMENT_SCHEMA)) for _ in range(1500)]
    texts = [
        None,
        *INVALID_DOCUMENTS,
        *valid_texts,
        *[corrupt_text(rng, text) for text in valid_texts],
    ]
    df = create_df(spark, "text string", [(text,) for text in texts])
    parsed_df = df.withColumn("complete", is_object("text")).withColumn(
        "read", evaluate_once(parse_json_object("text", DOCUMENT_SCHEMA))
    )
    results = to_tuples(
        parsed_df.selectExpr("text", "complete", "read IS NOT NULL", "read.*")
    )
    for text, is_valid, is_parsed, *fields in results:
        assert (tuple(fields) if is_parsed else None) == expected_parse_result(
            text
        ), text
        assert is_valid == is_parsed, text


def test_parse_json_array_matches_reference_parser(spark):
    rng = random.Random(2)
    valid_texts = [
        json.dumps(rng.choices(["a", "", None, 'é"],', "🌱"], k=rng.randint(0, 3)))
        for _ in range(400)
    ]
    df = create_df(
        spark,
        "text string",
        [
            (text,)
            for text in [
                None,
                *valid_texts,
                *[corrupt_text(rng, text) for text in valid_texts],
            ]
        ],
    )
    for text, elements in to_tuples(df.select("text", parse_json_array("text"))):
        assert elements == (
            tuple(load(text)) if isinstance(load(text), list) else None
        ), text


def test_string_arrays_without_escapes_match_reference_parser(spark):
    rng = random.Random(3)
    arrays = [
        rng.choices(["a", "", "], [", ",", "é", "🌱", " "], k=rng.randint(0, 3))
        for _ in range(300)
    ]
    valid_texts = [
        json.dumps(values, ensure_ascii=False)
        for values in [*arrays, ["long"] * 50_000]
    ]
    # The borderline and malformed arrays are synthetic test data.
    texts = [
        *valid_texts,
        *[corrupt_text(rng, text) for text in valid_texts],
        '["a"]\n',
        '["a\tb"]',
        '["a",]',
        '["a""b"]',
    ]
    df = create_df(spark, "text string", [(text,) for text in texts])
    for text, elements, is_valid in to_tuples(
        df.select("text", parse_json_array("text"), is_json_array("text"))
    ):
        assert elements == (
            tuple(load(text)) if isinstance(load(text), list) else None
        ), text
        assert is_valid == (elements is not None), text


@pytest.mark.parametrize(
    "number",
    ["2.0", "1999.10", "1e3", "12345678.5", "-0", "1E+400", "0.10000000000000000001"],
)
def test_numeric_literal_in_string_field_is_preserved_despite_other_type_mismatches(
    spark, number
):
    texts = [
        f'{{"id":7,"name":{number},"next":[{{"name":{number}}}]{extra_field}}}'
        for extra_field in ("", ',"levels":"x"')
    ]
    parsed_df = create_df(spark, "text string", zip(texts)).select(
        evaluate_once(parse_json_object("text", DOCUMENT_SCHEMA)).alias("read")
    )
    actual = to_tuples(
        parsed_df.selectExpr("read.name", "read.next[0].name", "read.mistyped")
    )
    assert actual == [(number, number, False), (number, number, True)]
    arrays_df = create_df(
        spark,
        "text string",
        [(f'[{number}, "a|", true, null, [{number},{{"k":"1|"}}]]',)],
    )
    assert to_tuples(arrays_df.select(parse_json_array("text"))) == [
        ((number, "a|", "true", None, f'[{number},{{"k":"1|"}}]'),)
    ]


def test_duplicate_json_keys_do_not_cause_data_loss(spark, tmp_path):
    doc_with_edge = '{"id":6,"name":"a","flag":"yes","next":[{"id":7,"name":"old","name":"x","z":1,"z":2}]}'
    doc_with_meta = '{"id":8,"name":"a","meta":{"k":1,"k":2}}'
    doc_with_number = '{"id":7,"name":2.0,"levels":"x"}'
    raw_rows = [
        (entity_id, text, timestamp_at(0))
        for entity_id, text in enumerate(
            [doc_with_edge, doc_with_meta, doc_with_number]
        )
    ]
    data_dir = write_tables(
        tmp_path,
        raw_entities=raw_rows,
        staged_entities=[(8, doc_with_meta, timestamp_at(0), 1)],
    )
    present_keys_df = (
        bronze.schema_drift_report(spark, data_dir)
        .where("kind != 'absent'")
        .select("json_key", "kind")
    )
    assert to_multiset(present_keys_df) == to_multiset(
        [("id", "number"), ("name", "string"), ("meta", "object")]
    )

    run_setup(spark, f"{tmp_path}/lake", f"{data_dir}/raw_entities.parquet")
    run_silver(spark, f"{tmp_path}/lake/bronze", f"{tmp_path}/lake/silver")
    silver_layer = Layer(spark, f"{tmp_path}/lake/silver")
    assert (
        to_tuples(silver_layer.read("fact_edges"))
        == to_tuples(silver.fact_edges(spark, data_dir))
        == [(6, 0, 7, "x", None)]
    )
    expected_entities = to_multiset(
        [
            (6, "a", None, None, None),
            (8, "a", None, None, None),
            (7, "2.0", None, None, None),
        ]
    )
    assert (
        to_multiset(silver_layer.read("dim_entity"))
        == to_multiset(silver.dim_entity(spark, data_dir))
        == expected_entities
    )


def test_coerce_lists_is_idempotent(spark):
    coerced_df = coerce_lists(
        create_df(spark, "levels string", [('["a", null]',), ("{a}",), (None,)]),
        ["levels"],
    )
    assert to_tuples(coerced_df) == [(("a", None), 0), (None, 1), (None, 0)]
    assert to_tuples(
        coerce_lists(coerced_df, ["levels"]).select("levels")
    ) == to_tuples(coerced_df.select("levels"))


@pytest.mark.parametrize(
    ("value", "kind"),
    [
        ("1", "number"),
        ("1e400", "number"),
        ('"[1]"', "string"),
        ("[]", "array"),
        ("{}", "object"),
        ("null", "null"),
    ],
)
def test_get_json_field_types(spark, value, kind):
    df = create_df(spark, "text string", [(f'{{"a.b": {value}}}',)])
    assert to_tuples(df.select(get_json_field_types("text"))) == [((("a.b", kind),),)]
