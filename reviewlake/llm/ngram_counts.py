"""Corpus count lookup for every n-gram of every text, without broadcasting or pruning a table.

Texts are stored in blocks of a few megabytes. Each block sends its distinct n-grams and their local
counts to hash buckets. Each bucket sums the counts and responds in request order, so the n-gram
keys need not be shuffled back. A frequent n-gram therefore costs only one record per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm import batches
from reviewlake.llm.frames import group_by_dense_id
from reviewlake.llm.lists import RaggedArray
from reviewlake.llm.words import LOWER_CASE, Words, trailing_ngrams
from reviewlake.sources.scratch import Materializer

# Text roles. Tuning texts are counted too, but also receive counts that exclude the tuning set.
COUNTED = "counted"
TUNING = "tuning"
UNSEEN = "unseen"

# Memory needed per requested n-gram when resolving a bucket.
BYTES_PER_NGRAM = 150

# Sentinel word hash that marks the end of a text.
_END_TOKEN_HASH = 0x2545F4914F6CDD1D


def store_blocks(texts: DataFrame, store: Materializer) -> DataFrame:
    """Store rows with a ``role`` and a ``text`` in compressed blocks that each have one role.

    Block ids are nearly contiguous, so partitioning by id is balanced.
    """

    def compress(record_batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        by_role = (
            batch.filter(pc.equal(batch["role"], role))
            for batch in record_batches
            for role in (COUNTED, TUNING, UNSEEN)
        )
        for block_index, block in enumerate(batches.split_batches(by_role)):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
                writer.write_batch(block)
            yield {
                "place": [block_index],
                "role": block["role"][:1],
                "texts": [len(block)],
                "tokens": [Words(block["text"]).counts.sum() + len(block)],
                "content": [sink.getvalue().to_pybytes()],
            }

    schema = "place int, role string, texts bigint, tokens bigint, content binary"
    blocks = batches.map_batches(texts, schema, compress)
    blocks = store(blocks.withColumn("task", F.spark_partition_id()))
    num_partitions = blocks.agg(F.zeroifnull(F.max("task")) + 1).first()[0]
    return blocks.withColumn("block", F.col("place") * num_partitions + F.col("task"))


def decode_block(content: pa.Scalar) -> tuple[pa.RecordBatch, RaggedArray]:
    """Return a block's rows and their token hashes: lowercased words followed by an end token."""
    batch = pa.ipc.open_stream(content.as_buffer()).read_next_batch()
    return batch, Words(batch["text"], LOWER_CASE).hashes.ending_with(_END_TOKEN_HASH)


def lookup_ngram_counts(blocks: DataFrame, order: int, num_buckets: int) -> DataFrame:
    """Return per-bucket count responses for the stored blocks' n-grams of the given ``order``.

    ``deleted`` marks responses whose counts exclude the tuning texts. Summing ``types`` over all
    rows gives the number of distinct n-grams counted.
    """

    def build_requests(block_batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in block_batches:
            for block_id, role, content in zip(
                batch["block"], batch["role"], batch["content"]
            ):
                codes, keys = _factorize_ngrams(decode_block(content)[1], order)
                counts = np.bincount(codes).astype(np.uint32) * (role.as_py() != UNSEEN)
                bucket_ids, indices_by_bucket = batches.partition_hashes(
                    keys, num_buckets
                )
                yield {
                    "bucket": bucket_ids,
                    "block": pa.repeat(block_id, len(bucket_ids)),
                    "tuning": np.full(len(bucket_ids), role.as_py() == TUNING),
                    "keys": batches.packed(indices_by_bucket, keys),
                    "counts": batches.packed(indices_by_bucket, counts),
                }

    request_schema = "bucket int, block int, tuning boolean, keys binary, counts binary"
    response_schema = "bucket int, block int, deleted boolean, dtype string, counts binary, types bigint"
    requests = group_by_dense_id(
        batches.map_batches(blocks, request_schema, build_requests), "bucket"
    )
    return requests.applyInArrow(_resolve_count_requests, response_schema).withColumn(
        "order", F.lit(order)
    )


def map_blocks_with_counts(
    blocks: DataFrame, responses: DataFrame, func: Callable, schema: str
) -> DataFrame:
    """Cogroup each block with its count responses and apply ``func`` to the two Arrow tables."""
    cogrouped = group_by_dense_id(blocks, "block").cogroup(
        group_by_dense_id(responses, "block")
    )
    return cogrouped.applyInArrow(func, schema)


def token_counts(
    tokens: RaggedArray, responses: pa.Table, order: int, num_buckets: int
) -> np.ndarray:
    """Return the count of the n-gram ending at each token of a block, given its responses."""
    codes, keys = _factorize_ngrams(tokens, order)
    matching = responses.filter(pc.equal(responses["order"], order)).sort_by("bucket")
    chunks = map(
        np.frombuffer, matching["counts"].to_pylist(), matching["dtype"].to_pylist()
    )
    counts = np.empty(len(keys))
    counts[batches.partition_hashes(keys, num_buckets)[1].values] = np.concatenate(
        list(chunks)
    )
    return counts[codes]


def _factorize_ngrams(tokens: RaggedArray, order: int) -> tuple[np.ndarray, np.ndarray]:
    return pd.factorize(trailing_ngrams(tokens, order).values)


def _resolve_count_requests(questions: pa.Table) -> pa.Table:
    counts = RaggedArray.from_binary(questions["counts"], np.uint32)
    codes, keys = pd.factorize(
        RaggedArray.from_binary(questions["keys"], np.uint64).values
    )
    request_codes = counts.holding(codes)
    totals = np.bincount(codes, counts.values)
    dtype = np.min_scalar_type(int(totals.max()))

    tuning_rows = np.flatnonzero(questions["tuning"].to_numpy())
    tuning_codes = request_codes.take(tuning_rows)
    without_tuning = totals - np.bincount(
        tuning_codes.values, counts.take(tuning_rows).values, len(keys)
    )
    responses = [
        request_codes.holding(totals.astype(dtype)[codes]),
        tuning_codes.holding(without_tuning[tuning_codes.values].astype(dtype)),
    ]
    row_indices = np.append(np.arange(len(questions)), tuning_rows)
    return pa.table(
        {
            "bucket": questions["bucket"].take(row_indices),
            "block": questions["block"].take(row_indices),
            "deleted": np.arange(len(row_indices)) >= len(questions),
            "dtype": pa.repeat(dtype.str, len(row_indices)),
            "counts": pa.concat_arrays(
                [response.to_binary() for response in responses]
            ),
            "types": np.where(
                np.arange(len(row_indices)) == 0, np.count_nonzero(totals), 0
            ),
        }
    )
