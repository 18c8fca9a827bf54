"""Small input tables covering the edge cases that their key constraints allow.

All names, documents and malformed payloads here are synthetic test data.
"""

import json
import random

from tests.helpers import LEVEL_RANKS, timestamp_at, document, make_listing_page

LARGEST_ID = 2**63 - 1
IDS = [-(2**63), -7, 0, *range(1, 55), 2**40, LARGEST_ID]
NAMES = [
    None,
    "",
    " ",
    "Ash",
    "ash",
    "ASH ",
    "Élan",
    "a_e",
    "50%",
    "a\\b",
    "x.y",
    "b, c",
    "ルカ🌱",
    "￮",
    "🌱",
    "a\nb",
]
SEARCH_TERMS = [
    None,
    None,
    None,
    "",
    "ash",
    "ASH",
    "_",
    "___",
    "a_e",
    "%",
    "\\",
    ".",
    "É",
    "カ_",
    "a_b",
    "' OR 1=1 --",
    " ",
]
LEVELS = [name for name, _, _ in LEVEL_RANKS] + ["Fabled", "adult", "", None]
OTHER_LABELS = ["Moss", "moss", "Moss ", "Todos", "", "Öre", None]

INVALID_DOCUMENTS = [
    "",
    "null",
    "[]",
    '[{"id": 1}]',
    '{"id": "1"}',
    '{"id": 1.0}',
    '{"id": null}',
    '{"ID": 1}',
    '{"id": 9223372036854775808}',
    '{"id": 1, "name": "cut',
    '{"id": 1} trailing',
    '{"id": 1}{"id": 2}',
    '{"id": 1},{"id": 2}',
    '{"id": 1, "next": []}]}',
    '{"id": 1, "levels": [{"id": 1,, "level": "Child"}]}',
    "{'id': 1}",
    "<html>Back soon</html>",
]


def tables(seed: int = 5) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return (
        _generate_crawl_tables(rng)
        | _generate_catalog_tables(rng)
        | {"export_rows": _generate_export_rows(rng)}
    )


def _generate_document(rng: random.Random, entity_id: int) -> str:
    def make_entries(make_entry, max_entries: int):
        entries = [
            rng.choice([make_entry()] * 12 + [None, 5, "text", [1]])
            for _ in range(rng.randint(0, max_entries))
        ]
        return rng.choice([entries] * 12 + [None, "text", {"id": 3}])

    def make_facet(name: str, labels: list):
        index = rng.randrange(len(labels))
        return {
            "id": rng.choice([index] * 12 + [None, "3"]),
            name: rng.choice([labels[index]] * 30 + [7, True]),
        }

    def make_edge():
        return {
            "id": rng.choice([*range(1, 45), None]),
            "name": rng.choice(NAMES),
            "condition": rng.choice(NAMES),
        }

    return document(
        entity_id,
        name=rng.choice([*NAMES[1:], 1999, "[not a list]"]),
        flag=rng.choice([True, False, None, "yes", 1]),
        releaseDate=rng.choice(["2001", 1999, None, {"year": 1}]),
        images=make_entries(
            lambda: {"href": rng.choice(["a.png", None]), "transparent": True}, 2
        ),
        levels=make_entries(lambda: make_facet("level", LEVELS), 2),
        types=make_entries(lambda: make_facet("type", OTHER_LABELS), 3),
        attributes=make_entries(lambda: make_facet("attribute", OTHER_LABELS), 2),
        fields=make_entries(
            lambda: make_facet("field", OTHER_LABELS)
            | {"image": rng.choice(["f.png", None])},
            2,
        ),
        skills=make_entries(
            lambda: make_facet("skill", NAMES)
            | {"translation": rng.choice(["", None])},
            3,
        ),
        prior=make_entries(make_edge, 8),
        next=make_entries(make_edge, 8),
        **rng.choice([{}, {}, {"Name": 1.5}, {"meta": {"id": 9}}]),
    )


def _generate_crawl_tables(rng: random.Random) -> dict[str, list[tuple]]:
    malformed_page = json.dumps(
        {"content": [None, 3, {"id": "4", "name": "x"}, {"id": 5}, {"id": 5}]}
    )
    runs = {
        1: [
            (0, 200, make_listing_page([1, 2], 2)),
            (1, 200, make_listing_page([2, 3], 2)),
            (2, 500, None),
        ],
        2: [(0, 200, make_listing_page([4], 3)), (2, 200, make_listing_page([5], 3))],
        3: [
            (0, 200, make_listing_page([6], 9)),
            (1, 200, '{"content": "none"}'),
            (2, 200, make_listing_page([7], 9)),
        ],
        4: [(1, 200, make_listing_page([8]))],
        5: [(0, 200, make_listing_page([9]) + "}")],
        6: [(0, 200, make_listing_page([]))],
        7: [
            (-1, 200, make_listing_page([10])),
            (0, 302, malformed_page),
            (1, 200, make_listing_page([11])),
        ],
        8: [
            (0, 200, make_listing_page([12], "5")),
            (1, 200, make_listing_page([13], 5)),
            (2**31 - 1, 200, "{}"),
        ],
        9: [
            (0, 200, make_listing_page(range(14, 36), 5)),
            (1, 200, make_listing_page(range(36, 48), 2)),
        ],
        10: [(0, 200, make_listing_page([50, 51]))],
        11: [(0, None, make_listing_page([1]))],
        12: [(0, 200, make_listing_page([1, 52, 999]))],
        13: [(-3, 200, make_listing_page([1]))],
    }
    pages = [
        (run_id, *page, timestamp_at(run_id))
        for run_id, run in runs.items()
        for page in run
    ]
    responses = [
        (10, entity_id, 1, 200, _generate_document(rng, entity_id), timestamp_at(5))
        for entity_id in (50, 51)
    ]
    responses.append((12, 52, 1, 200, _generate_document(rng, 52), timestamp_at(-30)))
    for run_id in (1, 2, 3, 7, 8, 9, 99):
        for entity_id in range(1, 48):
            for attempt in rng.sample(range(9), rng.randint(0, 4)):
                valid_body = _generate_document(rng, rng.choice([entity_id] * 5 + [2]))
                body = rng.choice(
                    [valid_body] * 5
                    + [None, rng.choice(INVALID_DOCUMENTS), '{"id": 1}', document("7")]
                )
                status = rng.choice([200] * 6 + [None, 301, 404, 429, 501, 503])
                responses.append(
                    (
                        run_id,
                        entity_id,
                        attempt,
                        status,
                        body,
                        timestamp_at(rng.choice([0, 59.99, 60, 200])),
                    )
                )
    staged = [
        (
            rng.choice([entity_id] * 9 + [1]),
            _generate_document(rng, entity_id),
            timestamp_at(rng.randint(-2, 2)),
            batch_no,
        )
        for batch_no in (-1, 1, 12, 13, 20)
        for entity_id in rng.choices([1] * 10 + list(range(20, 50)), k=25)
    ]
    staged += [(3, text, timestamp_at(0), 13) for text in INVALID_DOCUMENTS] + [
        (4, '{"id": 4,\r\n"name": null}', timestamp_at(0), 30)
    ]
    raw = [
        (entity_id, _generate_document(rng, entity_id), timestamp_at(0))
        for entity_id in range(1, 41)
    ]
    return {
        "listing_pages": pages + pages[:3],
        "detail_responses": responses + responses[::7],
        "raw_entities": raw,
        "staged_entities": rng.sample(staged, len(staged))
        + staged[::9]
        + [(*raw[5], 1)],
    }


def _generate_catalog_tables(rng: random.Random) -> dict[str, list[tuple]]:
    ids = [*IDS, 900, 901]
    labels = [("level", facet_id, label) for facet_id, label in enumerate(LEVELS)]
    labels += [("level", 3, "Child "), ("level", None, "x")]
    for facet in ("type", "attribute", "field"):
        labels += [
            (facet, facet_id, label) for facet_id, label in enumerate(OTHER_LABELS)
        ]
        labels += [
            (facet, 0, "Second spelling"),
            (facet, 7, "Moss"),
            (facet, 1, "moss", "other.png"),
        ]
    bridge_rows = [
        (entity_id, facet, rng.choice([*range(num_facet_ids), None]))
        for entity_id in ids
        for facet, num_facet_ids in (
            ("level", 14),
            ("type", 9),
            ("attribute", 9),
            ("field", 9),
            ("skill", 9),
        )
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]
    edges = [
        (
            source,
            position * 2,
            rng.choice([*ids, source, 1, 1, None]),
            rng.choice(NAMES),
            rng.choice(NAMES),
        )
        for source in ids
        for position in range(
            150 if source in (2, 3, 4) else rng.choice([0, 0, 1, 2, 4])
        )
    ]
    edges = [edge for edge in edges if edge[2] not in (5, 6, 7, 8, 900)]
    requests = [
        (
            request_id,
            timestamp_at(request_id),
            rng.choice(["list", "list", "list", "detail", "neighbors"]),
            rng.choice([*ids, 1, None]),
            rng.choice([None] * 20 + LEVELS),
            rng.choice([None] * 20 + OTHER_LABELS),
            rng.choice([None] * 20 + OTHER_LABELS),
            rng.choice(SEARCH_TERMS),
            rng.choice([None, None, None, True, False]),
            rng.choice([None, None, 1, 3, 100, 0, 101]),
            rng.choice([None, None, 0, 1, 7, -1, 2**31 - 1]),
        )
        for request_id in range(400)
    ]
    skills = [(index % 6, name) for index, name in enumerate(NAMES[:8])]
    return {
        "entities": [
            (entity_id, rng.choice(NAMES), rng.choice([True, False, None]))
            for entity_id in IDS
        ],
        "edges": rng.sample(edges, len(edges)),
        "entity_facets": bridge_rows + bridge_rows[::5],
        "facet_labels": labels,
        "skills": [*skills, (None, "x"), (7, "Ash"), (7, "Ash", "")],
        "level_ranks": LEVEL_RANKS,
        "api_requests": requests + requests[::10],
    }


def _generate_export_rows(rng: random.Random) -> list[tuple]:
    valid_arrays = [None, "[]", ' [ "a" ,"\\u00e9\\"", null, "a" ] ', "[1, true]"]
    invalid_arrays = [
        "",
        "null",
        "a",
        '"[]"',
        "{a,b}",
        '["a", "b',
        '["a"] x',
        '["a"],["b"]',
        '["a"]]',
        "['a']",
    ]

    def make_row(export_no, entity_id, name="", levels="[]", count=2**31 - 1):
        return (
            export_no,
            entity_id,
            name,
            None,
            None,
            None,
            levels,
            *rng.choices(valid_arrays, k=3),
            count,
        )

    rows = [
        make_row(export_no, entity_id)
        for export_no in range(1, 9)
        for entity_id in range(export_no + 3)
    ]
    rows += [
        make_row(2, None),
        make_row(2, None),
        make_row(4, 1),
        make_row(5, 50, name=None),
        make_row(3, 50, count=None),
    ]
    rows += [
        make_row(6, 60 + index, levels=text)
        for index, text in enumerate(invalid_arrays)
    ]
    return [
        *rows,
        make_row(7, 70, count=2**31),
        make_row(8, 70, name=None, count=-(2**31) - 1),
    ]
