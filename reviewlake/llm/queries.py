"""Predefined corpus queries, which take ``(spark, data_dir)``, and their settings.

The queries read the tables ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels``
(``doc_id``, ``quality``) and ``pages`` (``page_id``, ``url``, ``html``). Each ``*_SQL`` constant
is a DuckDB reference query for the result columns that do not depend on a trained model.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import archive_reader, fingerprints, mixing
from reviewlake.llm.archive_writer import PAGE_ID_FIELD, write_packages
from reviewlake.llm.frames import broadcast_if_small
from reviewlake.llm.jaccard import JaccardJoin
from reviewlake.llm.language_id import fit_profiles, identify_languages
from reviewlake.llm.language_model import score_documents
from reviewlake.llm.licenses import scan_licenses
from reviewlake.llm.packing import Vocabulary, pack_documents
from reviewlake.llm.quality_classifier import (
    SubwordModel,
    classify_quality,
    train_classifier,
)
from reviewlake.llm.quality_rules import apply_rules, fit_log_ratios
from reviewlake.queries.tables import read_table
from reviewlake.sources.scratch import materialize, new_scratch_path

# Mean weights of 5, 2 and 1. During training the highest weight decays and the lowest ramps up.
SCHEDULES = ((7.0, 3.0), (2.0, 2.0), (0.5, 1.5))

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_DOCS_SQL = """(SELECT doc_id,
    text: translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM documents)"""


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's license phrases and notices; ``score`` is the highest containment."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    has_phrase = (F.size("mentions") > 0).cast("double")
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("bigint").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        format_labels(F.col("mentions.label")).alias("base_labels"),
        format_labels(F.concat("mentions.label", "matches.label")).alias("labels"),
        F.greatest(F.array_max("matches.containment"), has_phrase).alias("score"),
    )


LICENSE_PHRASES_SQL = rf"""
WITH words AS (
    SELECT doc_id, w: regexp_extract_all(coalesce(text, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')
    FROM {_LOWERCASE_DOCS_SQL}),
places AS (
    SELECT doc_id, n_words: len(w), found: [
        {{'start': i - 1, 'label': if(w[i] = 'cc', 'cc-by', if(w[i] = 'all', 'reserved', 'gpl'))}}
        FOR i IN range(1, len(w) + 1)
        IF w[i] || ' ' || w[i + 1] = 'cc by' OR concat_ws(' ', w[i], w[i + 1], w[i + 2])
            IN ('general public license', 'all rights reserved')]
    FROM words)
SELECT doc_id, n_words, n_base: len(found), first_word: found[1].start, last_word: found[-1].start,
    base_labels: coalesce(array_to_string(list_sort(list_distinct(
        [place.label FOR place IN found])), ','), '')
FROM places"""


def with_trusted_flag(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, with ``trusted`` set for documents labelled high quality."""
    trusted_ids = (
        labels.where("quality = 1")
        .select("doc_id", F.lit(True).alias("trusted"))
        .distinct()
    )
    return docs.select("doc_id", "text").join(
        broadcast_if_small(trusted_ids), "doc_id", "left"
    )


def trusted_log_ratios(docs: DataFrame, labels: DataFrame) -> list[float]:
    """Run ``fit_log_ratios``, treating documents labelled high quality as trusted."""
    return fit_log_ratios(with_trusted_flag(docs, labels), F.col("trusted"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    log_ratios = trusted_log_ratios(docs, read_table(spark, data_dir, "labels"))
    return apply_rules(docs, log_ratios).drop("text")


QUALITY_MEASURES_SQL = rf"""
WITH texts AS (
    SELECT doc_id, text: coalesce(text, ''), w: {_WORDS_SQL}, filled: [
        line FOR line IN string_split(coalesce(text, ''), chr(10))
        IF regexp_matches(line, '[^\x20\x09-\x0D]')]
    FROM documents),
repeated AS (
    FROM (SELECT doc_id, start: unnest(range(len(w) - 4)), five: unnest([
              concat_ws(' ', w[i], w[i + 1], w[i + 2], w[i + 3], w[i + 4])
              FOR i IN range(1, len(w) - 3)]) FROM texts)
    QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
covered AS (
    SELECT doc_id, n: count(DISTINCT start + step) FROM repeated, range(5) steps(step) GROUP BY ALL)
SELECT doc_id, n_words: len(w),
    word_chars: length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')),
    n_symbols: len(regexp_extract_all(text, '[#*$%&|<>]')),
    n_dup_lines: len(filled) - len(list_distinct(filled)), n_repeat_words: coalesce(n, 0),
    base_failed: n_words < 10 OR 100 * n_repeat_words > 20 * n_words
FROM texts LEFT JOIN covered USING (doc_id)"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and number of links.

    Documents are linked if their five-word shingles have a Jaccard similarity of at least 0.75.
    """
    return JaccardJoin().counted_components(read_table(spark, data_dir, "documents"))


NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, shingle: unnest([
        concat_ws(' ', w[i], w[i + 1], w[i + 2], w[i + 3], w[i + 4])
        FOR i IN range(1, greatest(len(w) - 3, 2))])
    FROM (SELECT doc_id, w: {_WORDS_SQL} FROM {_LOWERCASE_DOCS_SQL}) WHERE len(w) > 0),
sizes AS (
    SELECT doc_id, n_shingles: count(shingle)
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a: x.doc_id, b: y.doc_id FROM sized x JOIN sized y USING (shingle)
    GROUP BY x.doc_id, y.doc_id, x.n_shingles, y.n_shingles
    HAVING 100 * count(*) >= 75 * (x.n_shingles + y.n_shingles - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other),
degrees AS (SELECT doc_id: a, n: count(*) FROM links WHERE a != b GROUP BY ALL)
SELECT doc_id, n_shingles, component_id: min(other), n_links: coalesce(n, 0)
FROM sizes JOIN reached USING (doc_id) LEFT JOIN degrees USING (doc_id) GROUP BY ALL"""


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's I-Match fingerprint, using a lexicon fitted to the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    signatures = fingerprints.compute_signatures(docs, fingerprints.fit_lexicon(docs))
    fingerprint = fingerprints.fingerprint(F.col("signature"))
    return signatures.select("doc_id", fingerprint.alias("fingerprint"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages, read the packages back, and return each page's record metadata."""
    pages = read_table(spark, data_dir, "pages")
    packages = write_packages(
        pages, new_scratch_path(spark, "archive"), datetime.now(UTC)
    )
    records = archive_reader.read_records(archive_reader.read_index(packages))
    page = F.struct(
        F.col("headers")[PAGE_ID_FIELD.lower()].cast("bigint").alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    metadata = records.select("record_id", "record_type", "headers", page.alias("page"))
    resolved_page = F.coalesce("original.page", "page")
    return archive_reader.resolve_revisits(
        materialize(metadata, "records"), "page"
    ).select(
        "page.page_id",
        resolved_page.payload_bytes.alias("payload_bytes"),
        resolved_page.payload_digest.alias("payload_digest"),
        "record_type",
        F.col("original.page.page_id").alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
SELECT page_id, payload_bytes, payload_digest,
    record_type: if(refers_to IS NULL, 'response', 'revisit'), refers_to
FROM (SELECT page_id, payload_bytes: strlen(payload), payload_digest: sha256(payload),
          refers_to: if(payload_bytes >= 100,
              nullif(min(page_id) OVER (PARTITION BY payload), page_id), NULL)
      FROM (SELECT page_id, payload: coalesce(html, '') FROM pages))"""


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, using profiles fitted to the 80% training split."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", _in_fold(0))
    profiles = fit_profiles(docs.where("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), profiles).drop(
        "text"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram language model fitted to the 80% training split."""
    return score_documents(
        read_table(spark, data_dir, "documents"), training=~_in_fold(1)
    )


def train_quality_model(docs: DataFrame, labels: DataFrame) -> SubwordModel:
    """Train a classifier for ``labels.quality`` on the 80% training split."""
    examples = labels.where(~_in_fold(0)).select(
        "doc_id", F.col("quality").alias("label")
    )
    return train_classifier(docs, examples)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, and whether to keep it."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs, read_table(spark, data_dir, "labels"))
    texts = docs.select("doc_id", _in_fold(0).alias("held_out"), "text")
    return classify_quality(texts, model).drop("text")


def piece_report(
    docs: DataFrame, tokenizer_dir: str | None = None, *, repeats_last: bool = False
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the pieces with token id checksums.

    Uses a BPE vocabulary with end-of-word markers.
    """
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    vocabulary = Vocabulary(path, end_id=2, drops_spaces=True)
    pieces = pack_documents(docs, vocabulary, repeats_last=repeats_last)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing similar documents together."""
    return piece_report(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the curriculum takes from each document, ordered by first position."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        mixing.with_word_count(docs).select("doc_id", "source", "size"), "words"
    )
    plan = mixing.plan_curriculum(
        doc_sizes, mixing.assign_schedules(doc_sizes, SCHEDULES)
    )
    return plan.select(
        *("doc_id", "size", "source_size", "target", "taken"),
        F.array_min("positions").alias("first_position"),
        F.array_max("positions").alias("last_position"),
    ).orderBy(F.asc_nulls_last("first_position"), "doc_id")


SOURCE_SIZES_SQL = f"""
SELECT doc_id, size, source_size: (sum(size) OVER (PARTITION BY source))::BIGINT
FROM (SELECT doc_id, source, size: len({_WORDS_SQL}) FROM documents)"""


def _in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold out of five. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold)
