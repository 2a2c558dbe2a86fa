"""Look up each row's tokens in a sentiment lexicon."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reviewlake import schemas
from reviewlake.functions.literals import typed_literal, create_literal_df
from reviewlake.functions.reuse import let, evaluate_once
from reviewlake.functions.text import is_negated
from reviewlake.operators.joins import lookup_join, null_safe_join
from reviewlake.operators.sizing import fits_broadcast

# Lexicons with up to this many words (about 1 MB) are inlined in the query plan.
MAX_INLINE_WORDS = 20_000

_SCORE_COLUMNS = ("valence", "polarity", "subjectivity")

# Common English review words by valence (-4 to 4), used when the lake has no lexicon yet.
STARTER_WORDS = {
    3.0: "amazing awesome excellent fantastic flawless love loved perfect superb wonderful",
    2.0: "beautiful best comfortable durable good great happy impressed recommend reliable sturdy",
    1.0: "affordable decent easy fast fine like liked nice pleasant smooth useful works worth",
    -1.0: "bulky difficult expensive mediocre noisy overpriced slow sticky uncomfortable weak",
    -2.0: "bad broke broken defective disappointed disappointing faulty flimsy leaked poor refund",
    -3.0: "awful dangerous garbage hate hated horrible junk terrible useless waste worst",
}


def starter_lexicon(spark: SparkSession) -> DataFrame:
    """Build a lexicon table from ``STARTER_WORDS``. Subjectivity grows with absolute valence."""
    entries = [
        (word, valence, valence / 4, 0.25 + abs(valence) / 4)
        for valence, words in STARTER_WORDS.items()
        for word in words.split()
    ]
    return create_literal_df(spark, schemas.LEXICON, entries)


def with_lexicon_hits(
    rows: DataFrame,
    tokens: Column,
    lexicon: DataFrame,
    keys: Sequence[str],
    max_inline: int = MAX_INLINE_WORDS,
    values: Sequence[str] = _SCORE_COLUMNS,
) -> DataFrame:
    """Add ``token_count`` and ``hits``, the ``values`` and ``negated`` flag of each matched token.

    Duplicate lexicon words are merged by averaging their values. A lexicon of at most
    ``max_inline`` words is inlined in a projection, so the text is never shuffled. A larger one is
    joined to the exploded tokens with the same result; ``keys`` should then be mostly unique.
    """
    if not keys:
        raise ValueError("Name the columns that identify a row")
    source_lexicon = lexicon.coalesce(1) if fits_broadcast(lexicon) else lexicon
    means = [F.avg(name).cast("double").alias(name) for name in values]
    deduplicated = source_lexicon.dropna(subset="word").groupBy("word").agg(*means)
    entries = (
        deduplicated.withColumn("word_hash", F.hash("word"))
        .limit(max_inline + 1)
        .collect()
    )
    if len(entries) > max_inline:
        return _hits_by_join(rows, tokens, deduplicated, keys, values)
    lookup_result = evaluate_once(
        let(tokens, lambda words: _hits_by_lookup(entries, words, values))
    )
    return (
        rows.withColumn("_found", lookup_result).select("*", "_found.*").drop("_found")
    )


def _hits_by_lookup(
    entries: Sequence[Row], tokens: Column, values: Sequence[str]
) -> Column:
    # Spark map lookups are linear scans, so hash the words into many small maps.
    buckets: list[dict] = [{} for _ in range(len(entries) + 1)]
    for entry in entries:
        buckets[entry.word_hash % len(buckets)][entry.word] = {
            name: entry[name] for name in values
        }
    entry_type = ",".join(f"{name}:double" for name in values)
    hash_table = typed_literal(buckets, f"array<map<string,struct<{entry_type}>>>")

    def lookup_token(token: Column) -> Column:
        return F.get(hash_table, F.pmod(F.hash(token), len(buckets)))[token]

    def build_hit(position: Column) -> Column:
        entry = lookup_token(F.get(tokens, position))
        return let(
            entry, lambda hit: hit.withField("negated", is_negated(tokens, position))
        )

    positions = F.transform(
        tokens, lambda token, i: F.when(lookup_token(token).isNull(), -1).otherwise(i)
    )
    hits = F.transform(F.array_remove(positions, -1), build_hit)
    return F.struct(F.array_size(tokens).alias("token_count"), hits.alias("hits"))


def _hits_by_join(
    rows: DataFrame,
    tokens: Column,
    lexicon: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    # A token hash distinguishes rows with the same key; exact duplicates share one set of hits.
    rows = rows.withColumn("_wording", F.xxhash64(tokens.isNull(), tokens))
    keys = [*keys, "_wording"]
    token_rows = explode_tokens(rows, tokens, *keys).withColumnRenamed("token", "word")
    flagged_lexicon = lexicon.withColumn("listed", F.lit(True))
    hit = F.when(F.col("listed"), F.struct("position", *values, "negated"))
    hits = F.transform(
        F.sort_array(F.collect_set(hit)), lambda h: h.dropFields("position")
    )
    hits_by_key = (
        lookup_join(
            token_rows.where(F.col("token_count").isNotNull()), flagged_lexicon, "word"
        )
        .groupBy(*keys, "token_count")
        .agg(hits.alias("hits"))
    )
    return null_safe_join(rows, hits_by_key, keys, "left").drop("_wording")


def explode_tokens(
    rows: DataFrame, tokens: Column, *passthrough_columns: str
) -> DataFrame:
    """Explode to one row per ``token``, with ``position``, ``negated`` and ``token_count``.

    An input row with no tokens produces one row with a null token.
    """
    return (
        rows.select(*passthrough_columns, evaluate_once(tokens).alias("tokens"))
        .select("*", F.posexplode_outer("tokens").alias("position", "token"))
        .withColumn("negated", is_negated(F.col("tokens"), F.col("position")))
        .withColumn("token_count", F.array_size("tokens"))
        .drop("tokens")
    )
