"""Small test corpora. All texts, names and credentials are synthetic."""

import random

from pyspark.sql.functions import lit

from tests.helpers import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "x",
    "one two",
    "It's   DON'T we'll 12345 -- ''quoted''!  \n\n  indented\ttab ",
    "Ünïcödé İstanbul ΣΟΦΟΣ ǅ straße é é W̊ ½ ² ſ",
    "no break   em line\u0085next 　 wide\x1c\x1f \x00 ﻿​ end",
    "日本語のテキスト и русский 🌱👩‍👩‍👧 ٣",
    "a <|endoftext|> b<|endoftext|><|startoftext|>c <|ENDOFTEXT|> <|endoftext",
    "a" * 3000 + " " + "-" * 500 + " " * 300 + "ab" * 400,
]

SYLLABLES = {
    "en": "th he in er an ing ed ou wh sh ly".split(),
    "de": "sch ein ung keit ich tz pf ä ö ü ge".split(),
    "fr": "eau eux que é è oi aux ç elle ment ai".split(),
}


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply `n_edits` random word substitutions or insertions to the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[generate_text(rng, 1)], [words[index], generate_text(rng, 1)], words[:1]]
        )
    return " ".join(words)


def generate_fuzz_texts(rng: random.Random, count: int) -> list[str]:
    """Generate texts by concatenating random fragments of the edge case texts."""
    fragments = [
        text[start : start + rng.randint(1, 14)]
        for text in EDGE_CASE_TEXTS[1:-1]
        for start in range(len(text))
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(count)]


def documents(spark, rows):
    """Create a three-partition DataFrame from (doc_id, text, ...) rows or a {doc_id: text} dict."""
    return create_df(
        spark, DOCUMENTS_SCHEMA, rows.items() if isinstance(rows, dict) else rows
    ).repartition(3)


def add_conflicting_columns(docs):
    """Add columns that collide with the operators' output and intermediate columns, plus one that needs quoting."""
    names = """ids decoded n_tokens digest row key value score rejected kept start length offset line lines places
        component component_id n_lines n_words label owner rank space position""".split()
    return docs.withColumns({name: lit("other") for name in [*names, "odd.`name`"]})
