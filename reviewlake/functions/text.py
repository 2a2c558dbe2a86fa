"""Tokenization, bigrams and negation detection for raw, untruncated text in any Unicode script."""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of letters and ASCII apostrophes.
WORD_CHARACTERS = r"\p{L}'"
SENTENCE_ENDS = ".!?"

NEGATORS = ("not", "no", "never")
NEGATING_SUFFIX = "n't"
NEGATION_WINDOW = 3


def replace_non_word_chars(text: Column | str) -> Column:
    """Replace non-word characters with spaces.

    There are few of them, so replacing and splitting on spaces is faster than matching every word.
    """
    return F.regexp_replace(text, f"[^{WORD_CHARACTERS} ]+", " ")


def split_on_spaces(text: Column | str) -> Column:
    """Split the text on spaces and drop empty strings."""
    return F.array_remove(F.split(text, " "), "")


def tokens(text: Column | str) -> Column:
    """Tokenize the text into lowercase words."""
    return split_on_spaces(F.lower(replace_non_word_chars(text)))


def normalize_apostrophes(text: Column | str) -> Column:
    """Convert typographic apostrophes to ASCII, so that "isn’t" is one token."""
    return F.replace(text, F.lit("’"), F.lit("'"))


def sentences(text: Column | str) -> Column:
    """Split the text on sentence-ending punctuation. Some segments may contain no words."""
    return F.split(text, f"[{SENTENCE_ENDS}]+")


def build_bigrams(token_array: Column) -> Column:
    """Return each pair of consecutive tokens, joined by a space."""
    next_tokens = F.slice(token_array, 2, F.array_size(token_array))
    return F.transform(
        next_tokens, lambda token, i: F.concat_ws(" ", F.get(token_array, i), token)
    )


def is_negated(token_array: Column, position: Column) -> Column:
    """Check for a negator in the ``NEGATION_WINDOW`` tokens before a 0-based position."""
    preceding_tokens = [
        F.get(token_array, position - offset)
        for offset in range(1, NEGATION_WINDOW + 1)
    ]
    negator_flags = [
        token.isin(*NEGATORS) | token.endswith(NEGATING_SUFFIX)
        for token in preceding_tokens
    ]
    return F.coalesce(reduce(operator.or_, negator_flags), F.lit(False))


def count_occurrences(text: Column | str, character: str) -> Column:
    """Count the occurrences of a single character in the text."""
    return F.length(text) - F.length(F.replace(text, F.lit(character), F.lit("")))


def count_where(array: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements that satisfy the predicate. Returns null for a null array."""
    return F.array_size(F.filter(array, predicate))


def array_sum(numbers: Column | str) -> Column:
    """Sum the non-null elements. Returns 0 if there are none, or null for a null array."""
    return F.aggregate(
        numbers, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0))
    )
