"""I-Match fingerprints (Chowdhury et al. 2002) with randomised lexicons (Kołcz et al. 2004).

Terms with mid-range IDF are the most informative and the most stable across near-duplicates. A
signature hashes a text's sorted terms in that range: once for the full lexicon, and once for each
of several random subsets, so an edit changes only some of the hashes. The subsets cover from 1/2
down to 1/512 of the lexicon to support texts of any length. The implementation uses only built-in
SQL functions.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions.literals import typed_literal
from reviewlake.functions.reuse import let, evaluate_once
from reviewlake.llm.frames import broadcast_if_small
from reviewlake.sources.scratch import materialize, workspace

# Number of times the lexicon is halved to produce each subset.
HALVINGS = (0, *(halvings for halvings in range(1, 10) for _ in range(3)))

_TERM_PATTERN = r"[\p{L}\p{N}]+"


def fit_lexicon(
    docs: DataFrame, min_idf: float = 0.85, max_idf: float = 6.5
) -> DataFrame:
    """Return the hashed terms whose ``idf``, ln(texts / texts with the term), is within range.

    Exact duplicates count once, and null text is treated as empty. Near-duplicates count
    separately, so the default ``min_idf`` is well below ln 3: a cluster covering a third of the
    corpus keeps its terms, even those that also occur in an eighth of the other texts.

    A term is a lowercased sequence of letters and digits. Regardless of corpus size, the lexicon
    has at most exp(``max_idf``) times as many terms as the average text.
    """
    texts = docs.select(F.ifnull("text", F.lit("")).alias("text"))
    texts = texts.withColumn("whole", F.xxhash64("text"))
    with workspace(docs.sparkSession, "copies") as materialize_temp:
        text_counts = materialize_temp(
            texts.groupBy("whole").agg(F.count("*").alias("copies"))
        )
        # Weight each duplicate by 1 / copies to avoid shuffling the texts to deduplicate them.
        doc_frequency = F.round(F.sum(1 / F.ifnull("copies", F.lit(1))))
        lexicon = (
            texts.join(
                broadcast_if_small(text_counts.where("copies > 1")), "whole", "left"
            )
            .select("copies", F.explode(_distinct_terms()).alias("spelling"))
            .groupBy(F.xxhash64("spelling").alias("term"))
            .agg(F.log(text_counts.count() / doc_frequency).alias("idf"))
            .where(F.col("idf").between(min_idf, max_idf))
        )
        return materialize(lexicon, "lexicon")


def compute_signatures(
    docs: DataFrame,
    lexicon: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    halvings: Sequence[int] = HALVINGS,
    seed: int = 0,
) -> DataFrame:
    """Return each document's ``keys`` and ``signature``: a ``terms`` count and ``hash`` per subset.

    Identical texts have identical signatures. A text with no lexicon terms, such as a null or
    empty one, uses its full-text hash as its only term, so it matches only exact duplicates.
    Rows are deduplicated on keys and text; null keys are kept.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    texts = docs.select(*keys, F.ifnull("text", F.lit(""))).toDF(*key_aliases, "text")
    in_lexicon = F.col("idf").isNotNull()
    doc_terms = (
        texts.withColumn("whole", F.xxhash64("text"))
        .select(
            *key_aliases,
            "whole",
            F.posexplode_outer(_distinct_terms()).alias("place", "term"),
        )
        .withColumn("term", F.xxhash64("term"))
        .join(broadcast_if_small(lexicon), "term", "left")
        .where(in_lexicon | (F.zeroifnull("place") == 0))
        .groupBy(*key_aliases, "whole")
        .agg(F.collect_list(F.when(in_lexicon, F.col("term"))).alias("terms"))
    )
    sorted_terms = F.sort_array(F.array_distinct("terms"))
    terms = F.when(F.size("terms") > 0, sorted_terms).otherwise(F.array("whole"))

    def summarize_terms(subset_terms: Column) -> Column:
        return F.struct(
            F.size(subset_terms).alias("terms"), F.xxhash64(subset_terms).alias("hash")
        )

    def hash_subset(mask: Column) -> Column:
        return let(
            F.filter("terms", lambda term: term.bitwiseAND(mask) == 0), summarize_terms
        )

    signature = F.transform(
        typed_literal(_subset_masks(halvings, seed), "array<bigint>"), hash_subset
    )
    signatures = doc_terms.withColumn("terms", evaluate_once(terms)).select(
        *key_aliases, evaluate_once(signature)
    )
    return signatures.toDF(*keys, "signature")


def fingerprint(signature: Column) -> Column:
    """Format a signature as comma-separated ``terms:hash`` entries, leaving empty subsets blank."""

    def format_subset(subset: Column) -> Column:
        return F.when(
            subset.terms > 0, F.concat_ws(":", subset.terms, F.hex(subset.hash))
        ).otherwise("")

    return F.array_join(F.transform(signature, format_subset), ",")


def signature_similarity(left: Column, right: Column) -> Column:
    """Return the weighted fraction, from 0 to 1, of subsets on which two signatures match.

    An edit is more likely to change a larger subset, so each is weighted by the inverse of its term
    count. This keeps long and short texts comparable. Subsets empty on both sides have zero weight.
    """

    def get_weight(a: Column, b: Column) -> Column:
        return F.zeroifnull(F.try_divide(F.lit(1.0), F.greatest(a.terms, b.terms)))

    def sum_weights(weights: Column) -> Column:
        return F.aggregate(weights, F.lit(0.0), lambda acc, x: acc + x)

    match_weights = F.zip_with(
        left, right, lambda a, b: (a == b).cast("int") * get_weight(a, b)
    )
    return F.zeroifnull(
        F.try_divide(
            sum_weights(match_weights), sum_weights(F.zip_with(left, right, get_weight))
        )
    )


def _distinct_terms() -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(_TERM_PATTERN), 0)
    )


def _subset_masks(halvings: Sequence[int], seed: int) -> list[int]:
    """Generate a random bitmask per subset, selecting terms whose hash has none of its bits set."""
    rng = random.Random(seed)
    return [
        sum(1 << bit for bit in rng.sample(range(63), num_bits))
        for num_bits in halvings
    ]
