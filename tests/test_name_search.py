"""Test name search against a brute-force regex match over every (name, term) pair."""

import random
import re

import pytest

from instar.operators import browse
from instar.operators.requests import match_search_terms
from tests.helpers import to_multiset, create_df

LETTERS = "aab_%\\.E é🌱ル\n"


def matches(name: str | None, term: str) -> bool:
    pattern = ".".join(re.escape(literal) for literal in term.split("_"))
    return bool(re.search(pattern, (name or "").lower(), re.DOTALL))


@pytest.mark.parametrize("many_terms", [False, True])
def test_every_match_is_found_exactly_once(spark, request, many_terms):
    if many_terms:
        request.getfixturevalue("large_data_plans")
    rng = random.Random(0)
    names = [
        None,
        "a" * 5000 + "b",
        *["".join(rng.choices(LETTERS, k=rng.randint(0, 12))) for _ in range(400)],
    ]
    terms = {
        "".join(rng.choices(LETTERS, k=rng.randint(0, 4))).lower() for _ in range(600)
    }
    matches_df = match_search_terms(
        create_df(spark, "entities", enumerate(names)),
        create_df(spark, "term string", zip(terms)),
    )
    expected = [
        (entity_id, term)
        for entity_id, name in enumerate(names)
        for term in terms
        if matches(name, term)
    ]
    assert to_multiset(matches_df.select("entity_id", "term")) == to_multiset(expected)


def test_anchor_shuffle_excludes_name_and_text_columns(spark, large_data_plans):
    matches_df = match_search_terms(
        create_df(spark, "entities", [(1, "Ash")]),
        create_df(spark, "term string", [("sh",)]),
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        matches_df._jdf.queryExecution(), "formatted"
    )
    shuffle_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\(anchor", plan
    )
    assert shuffle_inputs and not [
        columns for columns in shuffle_inputs if "text" in columns or "name" in columns
    ]


def test_wildcard_matches_one_character_of_any_byte_length(spark):
    entities = create_df(spark, "entities", enumerate(["🌱🌱x", "🌱x", "🌱abx"]))
    assert to_multiset(
        browse.search(entities, name_term="🌱_X").select("entity_id")
    ) == to_multiset([(0,)])
