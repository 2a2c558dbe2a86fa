"""Discover review topics and track them over time.

A topic is a set of words that frequently co-occur in different sentences of the same review, such
as "battery" and "charger". Stock phrases are excluded because they occur within one sentence, and
opinion words because they correlate with the star rating.

Word affinities are stored in a sparse table, so rare words are not lost to a vocabulary cap. Topics
are seeded by shared nearest neighbour clustering (Jarvis and Patrick 1973), so the data determines
their number. The remaining related words are then assigned to them, with no limit on topic size.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions import text
from reviewlake.functions.cleaning import event_date, valid_rating
from reviewlake.functions.reuse import evaluate_once
from reviewlake.operators.families import connected_components
from reviewlake.operators.joins import lookup_join
from reviewlake.operators.lexicon import with_lexicon_hits
from reviewlake.operators.products import product_categories, aggregate_by_category
from reviewlake.operators.ranking import (
    get_arrival_columns,
    with_global_row_number,
    top_n_per_group,
)
from reviewlake.sources.scratch import Materializer, materialize, workspace

NO_TOPIC = 0
LABEL_WORDS = 6

# Pair each word with this many non-stop words, counted from the start of the next sentence.
# This keeps the number of pairs linear in the review length.
COOCCURRENCE_WINDOW = 10
# An opinion word's mean rating differs from the global mean by this much beyond sampling error.
OPINION_RATING_THRESHOLD = 0.25
# Related words need this minimum lift and this many standard errors above expected co-occurrence.
MIN_LIFT = 2
MIN_STANDARD_ERRORS = 3
# Maximum neighbours per word, and their minimum affinity as a fraction of the word's highest.
NEIGHBOURS = 10
MIN_AFFINITY_SHARE = 0.4


def learn_topics(reviews: DataFrame) -> DataFrame:
    """Return (``topic``, ``word``, ``weight``) rows, numbering topics by descending total weight.

    Two words seed a topic if they are mutual neighbours and share another neighbour.
    Each remaining word is assigned to the topic with the highest total affinity to it, if any.
    A seed topic is merged into another if its affinity to that seed exceeds its internal affinity.
    """
    with workspace(reviews.sparkSession, "themes") as store:
        tokenized = _tokenize_reviews(reviews)
        neutral_words = store(
            _neutral_words(tokenized, reviews.agg(F.avg(valid_rating())).scalar())
        )
        affinities = store(
            _compute_affinities(
                store(_count_cooccurrences(tokenized)), neutral_words, store
            )
        )
        edges = store(_find_mutual_neighbours(affinities, store))
        weights = edges.groupBy(F.col("a").alias("node")).agg(
            F.sum("affinity").alias("weight")
        )
        seeds = store(
            connected_components(edges.select("a", "b")).join(weights, "node")
        )
        topic_words = _expand_topics(
            _merge_seed_topics(seeds, affinities, store), affinities, store
        )
        topics = topic_words.groupBy("component").agg(
            F.round(F.sum("weight"), 9).alias("total"), F.min("node").alias("first")
        )
        ranked_topics = with_global_row_number(
            topics, [F.desc("total"), "first"], "topic"
        )
        model = lookup_join(topic_words, ranked_topics, "component").selectExpr(
            "int(topic) AS topic", "node AS word", "weight"
        )
        return materialize(model, "themes")


def with_topic(reviews: DataFrame, model: DataFrame) -> DataFrame:
    """Add each review's highest-scoring ``topic``, or ``NO_TOPIC`` if none matches.

    A topic's score is the total weight of its distinct words in the review.
    """

    def get_top_topic(hits: Column) -> Column:
        def sort_key(topic: Column) -> Column:
            topic_hits = F.filter(hits, lambda hit: hit["topic"] == topic)
            return F.struct(-text.array_sum(topic_hits["weight"]), topic.alias("topic"))

        return F.array_min(F.transform(F.array_distinct(hits["topic"]), sort_key))[
            "topic"
        ]

    words = F.array_distinct(text.tokens(_full_review_text()))
    reviews_with_hits = with_lexicon_hits(
        reviews, words, model, get_arrival_columns(reviews), values=["topic", "weight"]
    )
    topic = F.coalesce(get_top_topic(F.col("hits")).cast("int"), F.lit(NO_TOPIC))
    return reviews_with_hits.withColumn("topic", evaluate_once(topic)).drop(
        "hits", "token_count"
    )


def topic_labels(model: DataFrame) -> DataFrame:
    """Return each ``topic`` with its highest-weighted words as ``topic_words``."""
    top_words = top_n_per_group(
        model, ["topic"], [F.round("weight", 9).desc(), "word"], LABEL_WORDS
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("rk", "word")))["word"]
    return top_words.groupBy("topic").agg(
        F.array_join(sorted_words, ", ").alias("topic_words")
    )


def topic_trends(
    reviews: DataFrame, products: DataFrame, model: DataFrame
) -> DataFrame:
    """Compute review count, share, mean rating and critical share by topic, category and year."""
    group_cols = ("topic", "review_year")
    product_totals = (
        with_topic(reviews, model)
        .withColumn("review_year", F.year(event_date()))
        .groupBy("parent_asin", *group_cols)
        .agg(
            F.count("*").alias("reviews"),
            F.count(valid_rating()).alias("rated"),
            F.sum(valid_rating()).alias("stars"),
            F.count_if(F.col("rating").between(1, 2)).alias("critical"),
        )
    )
    category_reviews = F.sum("reviews").over(
        Window.partitionBy("main_category", "review_year")
    )
    totals = aggregate_by_category(
        product_totals, product_categories(products), *group_cols
    )
    return totals.join(topic_labels(model), "topic", "left").select(
        *("topic", "topic_words", "main_category", "review_year", "reviews"),
        (F.col("reviews") / category_reviews).alias("review_share"),
        F.try_divide("stars", "rated").alias("avg_rating"),
        F.try_divide("critical", "rated").alias("critical_share"),
    )


def _full_review_text() -> Column:
    return text.normalize_apostrophes(F.concat_ws(". ", "title", "text"))


def _tokenize_reviews(reviews: DataFrame) -> DataFrame:
    """Return each review's valid ``rating`` and its ``words`` with their sentence indices.

    Stop words and words shorter than three characters are dropped.
    """
    stop_words = StopWordsRemover.loadDefaultStopWords("english")

    def tokenize_sentence(sentence: Column, sentence_index: Column) -> Column:
        content_words = F.filter(
            text.tokens(sentence), lambda w: (F.length(w) > 2) & ~w.isin(stop_words)
        )
        return F.transform(
            content_words,
            lambda w: F.struct(w.alias("word"), sentence_index.alias("sentence")),
        )

    words = F.flatten(
        F.transform(F.split(_full_review_text(), r"[.!?]\s"), tokenize_sentence)
    )
    return reviews.select(
        valid_rating().alias("rating"), evaluate_once(words).alias("words")
    )


def _neutral_words(tokenized: DataFrame, mean_rating: Column) -> DataFrame:
    """Return each distinct ``word``, excluding opinion words."""
    rating_deviation = F.abs(F.col("word_rating") - mean_rating)
    return (
        tokenized.select(
            "rating", F.explode(F.array_distinct("words.word")).alias("word")
        )
        .groupBy("word")
        .agg(F.count("*").alias("reviews"), F.avg("rating").alias("word_rating"))
        .where(
            F.zeroifnull(rating_deviation)
            < OPINION_RATING_THRESHOLD + 1 / F.sqrt("reviews")
        )
        .select("word")
    )


def _count_cooccurrences(tokenized: DataFrame) -> DataFrame:
    """Count the ``reviews`` in which each word pair (``a``, ``b``) co-occurs.

    ``mass`` is the length-normalised count, so long reviews covering many subjects do not dominate.
    """

    words = F.col("words")
    sentence_starts = F.col("starts")

    def mark_sentence_start(token: Column, index: Column) -> Column:
        return F.when(
            ~token.sentence.eqNullSafe(F.get(words, index - 1).sentence), index + 1
        )

    def build_sentence_pairs(start: Column, sentence_index: Column) -> Column:
        end = F.coalesce(
            F.get(sentence_starts, sentence_index + 1), F.col("length") + 1
        )
        context_words = F.slice(words, end, COOCCURRENCE_WINDOW).word

        def build_word_pairs(target_word: Column) -> Column:
            return F.transform(
                F.array_remove(context_words, target_word),
                lambda word: F.concat_ws(
                    " ", F.least(word, target_word), F.greatest(word, target_word)
                ),
            )

        return F.flatten(
            F.transform(F.slice(words, start, end - start).word, build_word_pairs)
        )

    pairs = F.array_distinct(
        F.flatten(F.transform(sentence_starts, build_sentence_pairs))
    )
    return (
        tokenized.select(F.size("words").alias("length"), "words")
        .withColumn(
            "starts",
            evaluate_once(F.array_compact(F.transform(words, mark_sentence_start))),
        )
        .select("length", F.explode(pairs).alias("pair"))
        .groupBy("pair")
        .agg(F.count("*").alias("reviews"), F.sum(1 / F.col("length")).alias("mass"))
        .withColumns(
            {
                word_col: F.split("pair", " ")[index]
                for index, word_col in enumerate("ab")
            }
        )
        .selectExpr("stack(2, a, b, b, a) AS (a, b)", "reviews", "mass")
    )


def _compute_affinities(
    cooccurrences: DataFrame, neutral_words: DataFrame, store: Materializer
) -> DataFrame:
    """Compute ``affinity`` for related word pairs.

    Affinity is observed minus expected mass, divided by the geometric mean of the marginal masses.
    """
    for word_col in "ab":
        cooccurrences = lookup_join(
            cooccurrences, neutral_words.toDF(word_col), word_col, "inner"
        )
    marginals = store(cooccurrences.groupBy("a").agg(F.sum("mass").alias("own")))
    # Pairs with fewer co-occurrences cannot reach the significance threshold at any lift.
    cooccurrences = cooccurrences.where(F.col("reviews") >= MIN_STANDARD_ERRORS**2)
    for word_col in "ab":
        cooccurrences = lookup_join(
            cooccurrences, marginals.toDF(word_col, f"mass_{word_col}"), word_col
        )
    marginal_product = F.col("mass_a") * F.col("mass_b")
    expected = marginal_product / marginals.agg(F.sum("own")).scalar()
    lift = F.col("mass") / expected
    is_related = (lift >= MIN_LIFT) & (
        F.sqrt("reviews") * (1 - 1 / lift) >= MIN_STANDARD_ERRORS
    )
    affinity = (F.col("mass") - expected) / F.sqrt(marginal_product)
    return cooccurrences.where(is_related).select("a", "b", affinity.alias("affinity"))


def _find_mutual_neighbours(affinities: DataFrame, store: Materializer) -> DataFrame:
    """Return pairs of mutual nearest neighbours that share at least one other neighbour."""
    nearest = top_n_per_group(
        affinities, ["a"], [F.round("affinity", 9).desc(), "b"], NEIGHBOURS
    )
    word_window = Window.partitionBy("a")
    neighbours = store(
        nearest.withColumn("highest", F.max("affinity").over(word_window))
        .where(F.col("affinity") >= MIN_AFFINITY_SHARE * F.col("highest"))
        .select(
            "a", "b", "affinity", F.collect_list("b").over(word_window).alias("circle")
        )
    )
    mutual_pairs = neighbours.join(
        neighbours.selectExpr("b AS a", "a AS b", "circle AS other_circle"), ["a", "b"]
    )
    return mutual_pairs.where(F.arrays_overlap("circle", "other_circle")).select(
        "a", "b", "affinity"
    )


def _merge_seed_topics(
    seeds: DataFrame, affinities: DataFrame, store: Materializer
) -> DataFrame:
    """Merge seeds until each one's highest total affinity is to itself.

    A topic with far more words than ``NEIGHBOURS`` can otherwise be split across several seeds.
    """
    while True:
        pairs = affinities
        for word_col in "ab":
            assignments = seeds.selectExpr(
                f"node AS {word_col}", f"component AS seed_{word_col}"
            )
            pairs = lookup_join(pairs, assignments, word_col, "inner")
        seed_affinities = (
            pairs.groupBy("seed_a", "seed_b")
            .agg(F.sum("affinity"))
            .toDF("a", "b", "pull")
        )
        best_matches = top_n_per_group(
            seed_affinities, ["a"], [F.round("pull", 9).desc(), "b"], 1
        )
        merge_edges = store(best_matches.where("a != b").select("a", "b"))
        if merge_edges.isEmpty():
            return seeds
        seed_mapping = connected_components(merge_edges).selectExpr(
            "node AS component", "component AS united"
        )
        remapped = lookup_join(seeds, seed_mapping, "component")
        seeds = store(
            remapped.selectExpr(
                "node", "ifnull(united, component) AS component", "weight"
            )
        )


def _expand_topics(
    topic_words: DataFrame, affinities: DataFrame, store: Materializer
) -> DataFrame:
    """Add words to topics until no unassigned word is related to an assigned one.

    A new word's ``weight`` is its total affinity to the topic it is assigned to.
    """
    while True:
        unassigned = affinities.join(
            topic_words.selectExpr("node AS a"), "a", "left_anti"
        )
        topic_affinities = (
            lookup_join(
                unassigned,
                topic_words.selectExpr("node AS b", "component"),
                "b",
                "inner",
            )
            .groupBy(F.col("a").alias("node"), "component")
            .agg(F.sum("affinity").alias("weight"))
        )
        best_matches = top_n_per_group(
            topic_affinities, ["node"], [F.round("weight", 9).desc(), "component"], 1
        )
        new_words = store(best_matches.drop("rk"))
        if new_words.isEmpty():
            return topic_words
        topic_words = store(topic_words.unionByName(new_words))
