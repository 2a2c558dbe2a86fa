"""Five-stage pipeline from raw documents to packed training sequences. Each stage is materialized.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage;
``sf_dir`` is the directory of the ``documents`` and ``labels`` tables. Every stage except the last
returns rows of ``docs`` with all columns unchanged, regardless of their names. Edge cases are
handled as documented in ``reviewlake.llm``, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.llm import mixing, queries
from reviewlake.llm.frames import restore_columns, stash_columns
from reviewlake.llm.jaccard import JaccardJoin
from reviewlake.llm.quality_classifier import classify_quality
from reviewlake.llm.quality_rules import apply_rules, fit_rules
from reviewlake.queries.tables import read_table
from reviewlake.sources.scratch import materialize, workspace


def keep_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the quality labels. Without labels, keep all."""
    model = queries.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return restore_columns(
        classify_quality(stash_columns(docs, "text"), model).where("predicted = 1")
    )


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or dissimilar to those labelled high quality."""
    flagged_df = queries.with_trusted_flag(docs, read_table(spark, sf_dir, "labels"))
    log_ratios, threshold = fit_rules(flagged_df, flagged_df.trusted)
    return restore_columns(
        apply_rules(stash_columns(docs, "text"), log_ratios, threshold).where("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per cluster."""
    return JaccardJoin().deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, each sampled zero, one or two times."""
    word_counts_df = mixing.with_word_count(
        stash_columns(docs, "doc_id", "source", "text")
    ).drop("text")
    plan = mixing.plan_curriculum(
        word_counts_df, mixing.assign_schedules(docs, queries.SCHEDULES)
    )
    return restore_columns(mixing.training_order(plan))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence segment. Repeats are packed after all first occurrences."""
    return queries.piece_report(docs, repeats_last=True)


STAGES = [
    ("quality_classifier", keep_by_classifier),
    ("quality_rules", keep_by_rules),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the documents. Each stage reads the previous stage's Parquet output."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (final_name, final_stage) = STAGES
    with workspace(spark, "corpus") as checkpoint:
        for _, stage in intermediate_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_name)
