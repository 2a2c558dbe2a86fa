"""Entry point for running corpus jobs with ``python -m reviewlake.llm`` or ``spark-submit``."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from reviewlake.cli import HANDLED_ERRORS, MAX_DISPLAY_ROWS, Options
from reviewlake.llm import archive_reader, packing, queries
from reviewlake.llm.archive_writer import write_packages
from reviewlake.llm.jaccard import JaccardJoin
from reviewlake.session import build_session
from reviewlake.sources.parquet import write_table
from reviewlake.sources.storage import validate_output_path

REPORTS = {
    query.__name__: query
    for query in (
        queries.license_scan,
        queries.quality_rules,
        queries.near_duplicates,
        queries.document_fingerprints,
        queries.archived_pages,
        queries.language_id,
        queries.language_model_scores,
        queries.quality_classifier,
        queries.packed_sequences,
        queries.source_mix,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected job and print the first rows of its output."""
    options = build_parser().parse_args(argv)
    spark = spark or build_session()
    try:
        # Most jobs write only after processing, so fail fast on a non-empty output directory.
        validate_output_path(spark, options.output, replace=False)
        output_df = options.job(spark, options)
    except HANDLED_ERRORS as error:
        raise SystemExit(f"reviewlake.llm: {error}") from error
    output_df.show(MAX_DISPLAY_ROWS, truncate=40)


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a predefined query on the input directory of tables and write the result."""
    return write_table(REPORTS[options.name](spark, options.input), options.output)


def _deduplicate(spark: SparkSession, options: Options) -> DataFrame:
    """Write one document per cluster of near duplicates."""
    similarity_join = JaccardJoin(options.threshold, options.shingle_words)
    return write_table(
        similarity_join.deduplicate(spark.read.parquet(options.input)), options.output
    )


def _pack(spark: SparkSession, options: Options) -> DataFrame:
    """Write documents as padded sequences of token ids, packing similar documents together."""
    docs = spark.read.parquet(options.input)
    sequence_length = options.sequence_tokens
    vocabulary = packing.Vocabulary(options.tokenizer, options.end_id)
    segments_df = packing.pack_documents(docs, vocabulary, sequence_length)
    return write_table(
        packing.assemble_sequences(segments_df, sequence_length, options.pad_id),
        options.output,
    )


def _archive(spark: SparkSession, options: Options) -> DataFrame:
    """Write a table of pages as WARC records in ZIP packages."""
    return write_packages(
        spark.read.parquet(options.input), options.output, datetime.now(UTC)
    )


def _read_archives(spark: SparkSession, options: Options) -> DataFrame:
    """Read the records from a directory of archive packages and write them as a table."""
    index_df = archive_reader.read_index(
        archive_reader.find_packages(spark, options.input)
    )
    filtered_index_df = (
        index_df.where(index_df.url.rlike(options.urls)) if options.urls else index_df
    )
    return write_table(archive_reader.read_records(filtered_index_df), options.output)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "reviewlake.llm", description="Prepare text for training."
    )
    subparsers = parser.add_subparsers(title="jobs", required=True, metavar="JOB")

    def add_command(
        name: str, job: Callable[[SparkSession, Options], DataFrame]
    ) -> Callable:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.add_argument(
            "--input", required=True, help="a Parquet table, or a folder"
        )
        command.add_argument("--output", required=True, help="a new or empty folder")
        command.set_defaults(job=job)
        return command.add_argument

    add_argument = add_command("query", _query)
    add_argument("name", choices=REPORTS)

    add_argument = add_command("deduplicate", _deduplicate)
    add_argument(
        "--threshold",
        type=float,
        default=JaccardJoin.threshold,
        help="least similarity",
    )
    add_argument("--shingle-words", type=int, default=JaccardJoin.shingle_words)

    add_argument = add_command("pack", _pack)
    add_argument(
        "--tokenizer", required=True, help="a JSON file of the tokenizers library"
    )
    add_argument(
        "--end-id", type=int, required=True, help="the id that follows each document"
    )
    add_argument("--pad-id", type=int, default=0)
    add_argument("--sequence-tokens", type=int, default=packing.SEQUENCE_TOKENS)

    add_command("archive", _archive)

    add_argument = add_command("read-archives", _read_archives)
    add_argument(
        "--urls", help="read only the records whose URL matches this regular expression"
    )
    return parser


if __name__ == "__main__":
    main()
