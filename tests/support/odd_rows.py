"""Edge-case rows for every input table. All are synthetic, and many are intentionally malformed."""

import json
from datetime import date
from itertools import cycle

from tests.support.tables import (
    MONDAY,
    POST_FILE_HEADER,
    TUESDAY,
    at,
    make_lexicon_entry,
    make_link,
    make_person,
    post,
    make_post_file,
    make_response,
    tweet,
)

FIRST_ID = 9_000_000_000
# The day before the latest batch date in the sample tables.
YESTERDAY = date(2024, 3, 9)

TEXTS = [
    None,
    "",
    '"""',
    " \t\r\n\x0b\f",
    "NULL",
    "...",
    "!?\n!!fatigue . . ! rash!!! nausea",
    "chest\npain chest pain CHEST \t Pain",
    'a|b,c\\d "fat"igue \\',
    "lone\rreturn",
    "  padded\r\n",
    "#starts with a hash #Tag #tag #TAG_2 ##x",
    "﻿😊😊 naïve café さかた rash😊rash",
    "x - ray X-RAY x-\nray high blood pressure test",
    "RT @Odd_One: @odd_one @Other @other@third",
    "see (https://lnk.example/odd1). https://lnk.example/odd1 http:// great",
    "10 mg babamolprex daily babamolprex , 10 mg. daily",
    "nausea " * 400,
    "w" * 5000 + " rash",
    "Take 10 mg of babamolprex twice daily! " * 250,
]
HANDLES = ["@Odd_One", "@odd_one", None, "", "@"]

POSTS = [
    post(FIRST_ID + i, text, handle=handle, collection_name=collection, sentiment=label)
    for i, (text, handle, collection, label) in enumerate(
        zip(
            TEXTS,
            cycle(HANDLES),
            cycle([None, "all", ""]),
            cycle([" Positive ", "mixed", None]),
        )
    )
] * 2 + [
    post(
        FIRST_ID + 100, posted_at=None, author_name=None, stakeholder_categories=" , "
    ),
    post(FIRST_ID + 101, author_name="", stakeholder_categories="A,B , A,B ,  , C"),
    post(FIRST_ID + 102, posted_at=at(YESTERDAY), author_name="Odd Twin"),
    post(FIRST_ID + 103, posted_at=at(YESTERDAY, 24, microseconds=-1)),
    post(FIRST_ID + 104, posted_at=at(YESTERDAY, 24)),
    post(FIRST_ID + 105, posted_at=at(YESTERDAY, 24.5)),
    post(FIRST_ID + 106, posted_at=at(YESTERDAY, 25, microseconds=1)),
]

CATEGORY_LISTS = [
    None,
    [],
    [{}],
    [None],
    [{"name": None}, {"name": "A"}],
    [{"name": ""}],
    [{"name": "A"}, {"name": "A"}, {"name": "B, C"}],
]
SCORES = [
    None,
    0,
    7,
    -1.5,
    1e2,
    "87.5",
    "",
    "n/a",
    "7,5",
    "1e3",
    " 5",
    "NaN",
    True,
    [1],
    {},
]

POST_RECORDS = [
    None,
    {},
    {"tweet": None, "timestamp": None},
    {"tweet": {"user": None, "Text": "wrong case"}},
    tweet("no names", display_name=None, screen_name=None),
    tweet("empty names", display_name="", screen_name="", verified=True),
    *[tweet(text) for text in TEXTS],
    *[
        tweet("categories", stakeholder_categories=categories)
        for categories in CATEGORY_LISTS
    ],
]
PEOPLE_RECORDS = [
    None,
    {"influence_rank": 1},
    {"user": None},
    {"user": {}},
    *[
        make_person("Odd Twin", stakeholder_categories=categories)
        for categories in CATEGORY_LISTS
    ],
]
COMPLETE_PEOPLE_RECORDS = [
    make_person(None),
    make_person(""),
    *[
        make_person(f"Odd {i}", score, hsg_score=score)
        for i, score in enumerate(SCORES)
    ],
]
LINK_RECORDS = [
    None,
    {"url": "https://lnk.example/odd1", "resolved_url": "https://lnk.example/loop1"},
    {"url": "https://lnk.example/odd2", "meta": None},
    {"url": "https://lnk.example/odd3", "meta": {}},
]
COMPLETE_LINK_RECORDS = [
    make_link(None, None, title=None, description=None),
    make_link("", "", title="", description=""),
    make_link("https://lnk.example/loop1", "https://lnk.example/loop2"),
    make_link("https://lnk.example/loop2", "https://lnk.example/loop1"),
    make_link(
        "ftp://site.example",
        "HTTPS://WWW.www.Site.Example:8080?x",
        title='"Chest" pain. Rash',
    ),
    make_link("https://lnk.example/nowhere", "https:///path"),
]


def _make_responses(array_key: str, *record_lists: list) -> list[dict]:
    bodies = [
        None,
        "",
        " \n",
        "null",
        "[]",
        "<html>Bad gateway</html>",
        json.dumps({array_key: [{}]})[:-1],
        json.dumps({array_key: [{}]}) + " {}",
        {"error": "rate limit"},
        {array_key: None},
        {array_key: {}},
        {array_key: "[]"},
        {array_key.upper(): [{}]},
        {array_key: []},
        *[{array_key: records} for records in record_lists],
        *[
            json.dumps({array_key: records}, indent=1, ensure_ascii=False)
            for records in record_lists
        ],
    ]
    return [
        make_response(FIRST_ID + i, body, day, account_id=FIRST_ID + i // 4)
        for i, (body, day) in enumerate(zip(bodies, cycle([MONDAY, TUESDAY])))
    ]


def _quote_csv_field(text: str | None) -> str:
    return '"{}"'.format((text or "").replace('"', '""'))


FILE_BODIES = [
    None,
    None,
    "",
    "",
    POST_FILE_HEADER,
    "name|IDs\nAnn|@ann\n",
    "contents|IDs\nrash|@ann\n",
    "Contents\nawful rash\n\n \n",
    'Contents|Sentiment|"IDs"\r\n\r\nrash|odd|@ann\r\nshort\r\na|b|c|d\r\n||\r\n',
    'IDs,Contents\n@ann,"""Chest"" pain, rash"\n@bob,"cut\noff',
    "IDs|Contents\n" + "".join(f"@odd|{_quote_csv_field(text)}\n" for text in TEXTS),
    "Contents|date\na|2024-02-30T00:00:00\nb|2024-02-29 23:59:59.5-01:30\nc|2024-02-12\n",
]


def _make_span(first_char: int | None, last_char: int, metadata: dict | None) -> dict:
    return {
        "first_char": first_char,
        "last_char": last_char,
        "result": "x",
        "metadata": metadata,
    }


SPAN_LISTS = [
    None,
    [],
    [None],
    [
        _make_span(2, 5, None),
        _make_span(2, 5, {"Entity": "PROBLEM"}),
        _make_span(None, 5, {"entity": "PROBLEM"}),
    ],
    [_make_span(2, 5, {"entity": "PROBLEM"})] * 2,
]
ANNOTATED_POSTS = [
    {
        "annotation_id": FIRST_ID + i,
        "model_name": "ner_clinical",
        "fold": fold,
        "contents": text,
        "ner_chunk": spans,
    }
    for i, (fold, text, spans) in enumerate(
        (fold, text, spans)
        for fold in ("train", "test")
        for text in (None, "😊 rash")
        for spans in SPAN_LISTS
    )
]

EDGE_CASE_ROWS = {
    "posts": POSTS,
    "post_responses": _make_responses("tweets", POST_RECORDS, POST_RECORDS[:5]),
    "people_responses": _make_responses(
        "influencers", PEOPLE_RECORDS, COMPLETE_PEOPLE_RECORDS
    ),
    "link_responses": _make_responses("urls", LINK_RECORDS, COMPLETE_LINK_RECORDS),
    "post_files": [
        make_post_file(FIRST_ID + i, body) for i, body in enumerate(FILE_BODIES)
    ],
    "annotated_posts": ANNOTATED_POSTS,
    "entity_lexicon": [make_lexicon_entry("ner_clinical", "!", "PROBLEM", added_in=2)],
    "polarity_lexicon": [{"word": "?", "polarity": -1}],
}
