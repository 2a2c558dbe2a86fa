"""Small input tables with nulls, duplicates, skewed keys and boundary values.

All values are synthetic test data, including the malformed JSON and garbled text.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq

from reviewlake import schemas
from tests.support import SCHEMAS, make_arrow_table, millis

PRODUCT_CODES = [
    "A",
    "A",
    "A",
    "A",
    "B",
    "C",
    "a",
    " A",
    "",
    "  ",
    "é",
    "𝒜",
    "ｚ",
    "x" * 51,
    "NEW",
]
TEXTS = [
    "",
    "  ",
    "?!.",
    "Great battery. Not a good price!",
    "The screen isn't bad, the SOUND is AWFUL!!! Why?",
    "It isn’t good",
    "never ever was it good. no. good",
    "bad price, bad price, bad shipping",
    "bad price, bad price, bad shipping",
    'a "quoted", \\ back\\"slash\r\nnext\tline\n ',
    "ÉTÉ très bon; café 好い 👍🏽 𝒜BCD",
    "''' rhythm strengths xyz DON'T",
    "good " * 400 + "but at the very end the battery is awful",
]
DETAILS = [
    '{"brand": "Acme"}',
    '{"brand": "acme ", "Brand": "Other"}',
    '{"Brand": "Caf\\u00e9 \\"X\\"", "size": null}',
    '{"brand": " ", "Brand": "Second"}',
    '{"brand": ""}',
    '{"brand": 7}',
    '{"brand": true}',
    '{"brand": ["A"]}',
    '{"brand": {"name": "A"}}',
    '{"nested": {"brand": "Deep"}}',
    '{"brand": "Cut',
    "{'brand': 'Single'}",
    '{"brand": "A"} trailing',
    '[{"brand": "A"}]',
    "{}",
    "",
]
TIMESTAMPS = [
    "1995-12-31 23:59:59.999",
    "1996-01-01",
    "2019-12-31 23:59:59.999",
    "2020-02-29 12:00:00.120",
    "2020-03-08 02:30",
    "2020-03-09 00:00",
    "2021-01-03 10:00",
    "2023-06-30 23:00",
    "2099-12-31 23:59:59.999",
    "2100-01-01",
]
RATINGS = [1.0, 1.0, 2.0, 2.5, 3.0, 4.0, 4.5, 5.0, 5.0, 0.0, -1.0, 10.0]
VOTES = [0, 0, 1, 2, 7, -1, 2**31 - 1]
LABELS = ["positive", "positive", "negative", "neutral", "error", "Positive"]

VALUES_BY_COLUMN = {
    **dict.fromkeys(["asin", "parent_asin", "asin_unified"], PRODUCT_CODES),
    **dict.fromkeys(
        ["user_id", "reviewer_id"], ["u1", "u1", "u2", "u3", "u4", "u5", "", " "]
    ),
    **dict.fromkeys(["text", "review_text"], TEXTS),
    **dict.fromkeys(["details", "product_details"], DETAILS),
    **dict.fromkeys(["rating", "overall"], RATINGS),
    **dict.fromkeys(["helpful_vote", "helpful_votes", "total_votes"], VOTES),
    "timestamp": [*map(millis, TIMESTAMPS), 0, -1, 2**63 - 1, -(2**63)],
    "verified_purchase": [
        "true",
        " YES ",
        "t",
        "-1",
        "+02",
        "00",
        "1.0",
        "\ttrue",
        "y\n",
        "",
    ],
    "price": [
        "19.99",
        " 5 ",
        "007.50",
        "5.",
        ".5",
        "-1",
        "$3",
        "1e3",
        "NaN",
        "1,000",
        "5\n",
        "",
    ],
    "product_price": [-1.0, 0.0, 9.99, 10.0, 25.0, 50.0, 100.0, 200.0, 500.0, 500.01],
    "product_title": ["Lamp", "", "😀" * 199 + "ab", "😀" * 199 + "ac"],
    "main_category": ["Audio", "Audio", "Audio", "audio", " Audio", ""],
    "review_id": ["r1", "r1", "r2", "r" * 101, *(f"id{n}" for n in range(400))],
    "review_year": [1900, 2015, 2019, 2019, 2020, 2021, 2022, 2024],
    "review_month": [1, 1, 6, 12, 13],
    "final_sentiment": LABELS,
    "match_type": ["unmatched", "parent_asin", "asin"],
    "rating_sentiment_alignment": ["aligned", "misaligned", "partial"],
}
VALUES_BY_TYPE = {
    "string": ["x", "x", "y", ""],
    "int": [0, 1, 5, 12],
    "bigint": [0, 1_600_000_000],
    # These values sum exactly in floating point, so rounding cannot push a mean across a threshold.
    "double": [-1.25, -0.625, 0.0, 0.25, 0.5, 0.75, 1.0],
    "boolean": [True, False],
    "date": [date(2019, 1, 31), date(2020, 6, 1)],
    "timestamp_ntz": [datetime.fromisoformat(time) for time in TIMESTAMPS],
    "array<string>": [[], [""], ["a,b", None, 'c"\n']],
    schemas.IMAGES: [[], [{"url": "u", "kind": None}, {"url": "", "kind": "side"}]],
    schemas.VIDEOS: [[], [{"url": None, "title": None}]],
}
LEXICON = [
    {"word": "good", "valence": 2.0, "polarity": 0.5, "subjectivity": 0.5},
    {"word": "great", "valence": 3.0, "polarity": 0.75},
    {"word": "bad", "valence": -2.5, "polarity": -0.5, "subjectivity": 0.75},
    {"word": "awful", "valence": -3.0},
    {"word": "no", "valence": -1.0},
    {"word": "été", "polarity": 0.25, "subjectivity": 1.0},
    {"word": "don't", "valence": 0.0},
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write all input tables with rows sampled from the values above and return the directory."""
    rng = random.Random(seed)

    def generate_row(schema: schemas.Schema) -> dict:
        return {
            name: (
                None
                if rng.random() < 0.1
                else rng.choice(VALUES_BY_COLUMN.get(name) or VALUES_BY_TYPE[dtype])
            )
            for name, dtype in schema.items()
        }

    def generate_with_duplicates(schema: schemas.Schema, count: int) -> list[dict]:
        rows = [generate_row(schema) for _ in range(count)]
        return rows + rng.sample(rows, count // 4) + [rows[0]] * (count // 2)

    def to_landed_lines(records: list[dict]) -> list[dict]:
        lines = [json.dumps(record) for record in records]
        lines += [
            "",
            "null",
            "{}",
            "[{}]",
            lines[0][:-1],
            lines[0] + lines[1],
            f" {lines[2]} ",
        ]
        lines += [
            '{"overall": 4, "rating": "five", "helpful_vote": 1.0, "helpful_votes": 3}'
        ]
        lines += [
            '{"parent_asin": 5, "price": 12, "rating_number": 3000000000, "rating_count": 2}'
        ]
        days = [rng.randint(1, 3) for _ in lines]
        return [
            {
                "line": line,
                "file_name": f"day-{day}",
                "landed_at": datetime(2023, 12, day, 6),
            }
            for line, day in zip(lines, days)
        ]

    reviews = generate_with_duplicates(schemas.REVIEW_FIELDS, 400)
    review_updates = [
        {**review, "helpful_vote": rng.choice(VOTES)}
        for review in rng.sample(reviews, 80)
    ]
    product_updates = [
        {**generate_row(schemas.PRODUCT_FIELDS), "details": {"Brand": "New"}}
        for _ in range(10)
    ]
    tables = {
        "raw_reviews": reviews + review_updates[:40],
        "raw_products": generate_with_duplicates(schemas.PRODUCT_FIELDS, 16),
        "review_lines": to_landed_lines(
            review_updates[40:] + generate_with_duplicates(schemas.REVIEW_FIELDS, 20)
        ),
        "product_lines": to_landed_lines(product_updates),
        "beauty_reviews": generate_with_duplicates(schemas.SILVER, 400),
        "scored_reviews": generate_with_duplicates(schemas.GOLD, 400),
        "lexicon": LEXICON,
    }
    return write_tables(output_dir, tables)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables and return the directory. Tables missing from ``tables`` are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
