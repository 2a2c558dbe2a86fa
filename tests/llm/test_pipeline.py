"""Each corpus pipeline stage must handle its injected test cases and leave other rows unchanged."""

from __future__ import annotations

import random
from collections import Counter
from unittest import mock

import corpus_pipeline
from reviewlake.queries.tables import read_table
from tests.llm import corpus
from tests.llm.conftest import write_tables
from tests.support import records


def test_stages_handle_injected_cases(spark, planted_corpus_dir):
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, data_dir):
            stage_inputs.append(records(docs))
            return stage(spark, docs, data_dir)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    with mock.patch.object(corpus_pipeline, "STAGES", stages):
        chunks = records(corpus_pipeline.run(spark, planted_corpus_dir))

    source_rows = records(read_table(spark, planted_corpus_dir, "documents"))
    assert all(row in source_rows for rows in stage_inputs for row in rows)
    _, classified_ids, filtered_ids, deduped_ids, mixed_ids = (
        [row["doc_id"] for row in rows] for rows in stage_inputs
    )
    assert set(classified_ids) & set(range(150)) == {*range(100), *range(130, 150)}
    assert sorted(filtered_ids) == sorted([*range(100), 50, *range(130, 150)])
    assert sorted(deduped_ids) == list(range(100))

    words_before, words_after = (
        sum(len(corpus.words(row["text"])) for row in rows) for rows in stage_inputs[3:]
    )
    assert abs(words_after - 1.5 * words_before) <= 4 * 400 / 2
    assert max(Counter(mixed_ids).values()) == 2
    assert Counter(
        chunk["doc_id"] for chunk in chunks if chunk["start"] == 0
    ) == Counter(mixed_ids)

    chunks.sort(key=lambda chunk: (chunk["sequence_id"], chunk["offset"]))
    packed_ids = [chunk["doc_id"] for chunk in chunks if chunk["start"] == 0]
    assert sorted(packed_ids[: len(set(mixed_ids))]) == sorted(set(mixed_ids))


def test_quality_rules_reject_rare_spam_and_keep_clean_texts(spark, tmp_path):
    rng = random.Random(2)
    clean_texts = [corpus.generate_text(rng, rng.randint(30, 300)) for _ in range(2000)]
    # Synthetic low-quality texts: two-thirds prose, one-third spam.
    spam_texts = [
        f"{corpus.generate_text(rng, 80)} {corpus.generate_spam(rng, 40)}"
        for _ in range(10)
    ]
    labels = [
        {"doc_id": doc_id, "quality": 1} for doc_id in range(0, len(clean_texts), 3)
    ]
    data_dir = write_tables(
        tmp_path,
        documents=corpus.make_document_rows(clean_texts + spam_texts),
        labels=labels,
    )

    filtered_df = corpus_pipeline.keep_by_rules(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    assert sorted(row["doc_id"] for row in records(filtered_df)) == list(
        range(len(clean_texts))
    )


def test_empty_input_returns_no_rows(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []
