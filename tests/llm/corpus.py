"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

SCHEMA = {"doc_id": "bigint", "text": "string", "lang": "string", "source": "string"}

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba de ki lo mu na pe ri so tu va we".split()


def generate_text(
    rng: random.Random, num_words: int, syllables: list[str] = _SYLLABLES
) -> str:
    """Generate ``num_words`` synthetic words. Shorter words repeat more often."""
    lengths = rng.choices([1, 2, 3, 4], k=num_words)
    return " ".join("".join(rng.choices(syllables, k=length)) for length in lengths)


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply random edits that each delete a word or replace it with one or two generated words."""
    tokens = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + 1] = generate_text(rng, rng.choice([0, 1, 1, 2])).split()
    return " ".join(tokens)


def generate_spam(rng: random.Random, num_words: int) -> str:
    """Generate spam text with symbols appended to every word."""
    return " ".join(
        word + rng.choice(["$$$", "!!", " |"])
        for word in generate_text(rng, num_words).split()
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE ",
    "one two three four",
    "İstanbul ÉCOLE école Straße é J̌   x y \x00 \x1c\x85 👍🏽 日本語のテキスト",
    "12 + 34 = 46 <|endoftext|> isn't #*$%&|<>",
    "same line\n\nsame line\n \n \nsame line\r\nsame line",
    "la la la la la la la",
    "x" * 100_000,
    generate_text(random.Random(0), 30_000),
]


def make_document_rows(texts: Iterable[str | None]) -> list[dict]:
    """Build document rows with sequential IDs starting at 0."""
    return [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]


def with_duplicate_and_null_ids(rows: list[dict]) -> list[dict]:
    """Return the rows plus an exact duplicate, a null-ID copy and an ID collision.

    The first two copy the last row. The third is the second-to-last row with the last row's ID.
    """
    *_, previous_row, last_row = rows
    return [
        *rows,
        last_row,
        {**last_row, "doc_id": None},
        {**previous_row, "doc_id": last_row["doc_id"]},
    ]


def documents(spark: SparkSession, rows: Iterable[dict], *extra_cols: str) -> DataFrame:
    """Build a three-partition DataFrame in which each extra column is filled with its own name."""
    schema = SCHEMA | dict.fromkeys(extra_cols, "string")
    extra_values = {name: name for name in extra_cols}
    return make_df(spark, schema, [row | extra_values for row in rows]).repartition(3)


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def to_arrow_array(texts: Iterable[str | None]) -> pa.Array:
    """Convert texts to an Arrow string array, as a Spark task would receive them."""
    return pa.array(list(texts), pa.string())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching ``tests.support.collect_sorted_tuples``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
