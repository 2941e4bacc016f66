"""Build training sequences that never cross document boundaries and need no padding.

Implements dataset decomposition (Pouransari et al., 2024): each document is split by the binary representation
of its length, each chunk becomes a sequence, and each batch is drawn from a bucket of equal-length sequences.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    format_string,
    input_file_block_start,
    input_file_name,
    spark_partition_id,
)

from sightline.llm.batches import (
    to_binary_array,
    split_batches_by_bytes,
    get_data_and_offsets,
    to_utf8_bytes,
)
from sightline.llm.rows import join_groups, with_running_totals, stored
from sightline.llm.tokens import (
    ID_BYTES,
    MAX_TEXT_BATCH_BYTES,
    build_encoder,
    broadcast_tokenizer,
)
from sightline.operators.frames import aggregate
from sightline.scratch import checkpoint


def split_into_power_of_two_chunks(
    doc_tokens: np.ndarray, max_bucket: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, start and bucket of each ``2 ** bucket``-token chunk, longest first per document."""
    buckets = np.arange(max_bucket, -1, -1)
    counts = doc_tokens[:, None] >> buckets
    counts[:, 1:] &= 1
    doc_idx = np.repeat(np.arange(len(doc_tokens)), counts.sum(axis=1))
    bucket = np.repeat(np.tile(buckets, len(doc_tokens)), counts.ravel())
    length = 1 << bucket
    start = np.cumsum(length) - length - (np.cumsum(doc_tokens) - doc_tokens)[doc_idx]
    return doc_idx, start, bucket


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in pairwise(
            [0, *pc.run_end_encode(batch["split"]).run_ends.to_pylist()]
        ):
            yield batch.slice(start, stop - start)


def _tokenize_and_chunk(
    docs: DataFrame, max_bucket: int, end_id: int, tokenizer_path: str | None
) -> DataFrame:
    """Return one row per chunk, with its input ``split`` and ``place``, its index within that split and bucket."""
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    eos_bytes = end_id.to_bytes(ID_BYTES, "little")

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = build_encoder(tokenizer_broadcast.value)
        counts_by_split = {}
        for batch in split_batches_by_bytes(
            _slice_batches_by_split(batches), "text", MAX_TEXT_BATCH_BYTES
        ):
            split = batch["split"][0].as_py()
            ids, offsets = get_data_and_offsets(
                pc.binary_join_element_wise(encode(batch["text"]), eos_bytes, b"")
            )
            doc_tokens = np.diff(offsets) // ID_BYTES
            doc_idx, start, bucket = split_into_power_of_two_chunks(
                doc_tokens, max_bucket
            )
            running_counts = counts_by_split.get(split, 0) + np.cumsum(
                bucket[:, None] == np.arange(max_bucket + 1), axis=0
            )
            counts_by_split[split] = running_counts[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": start,
                    "ids": to_binary_array(ids, ID_BYTES << bucket),
                    "doc_tokens": doc_tokens[doc_idx],
                    "bucket": bucket.astype(np.int32),
                    "split": batch["split"].take(doc_idx),
                    "place": running_counts[np.arange(len(doc_idx)), bucket] - 1,
                }
            )

    # Spark assigns files to tasks by size, so use file names and offsets to recover the order rows were written in.
    split = format_string(
        "%s %020d %010d",
        input_file_name(),
        input_file_block_start(),
        spark_partition_id(),
    )
    texts_df = docs.select(
        docs["doc_id"].cast("BIGINT").alias("doc_id"),
        to_utf8_bytes("text").alias("text"),
        split.alias("split"),
    )
    schema = "doc_id BIGINT, start BIGINT, ids BINARY, doc_tokens BIGINT, bucket INT, split STRING, place BIGINT"
    return texts_df.mapInArrow(chunk_batches, schema)


def pack(
    docs: DataFrame,
    max_length: int = 2048,
    end_id: int = 1,
    batch_tokens: int = 2**19,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into sequences whose lengths are powers of two.

    Returns one row per sequence: ``doc_id``, its ``start`` offset within the document's ``doc_tokens``, its
    ``length`` and its ``ids`` as little-endian unsigned 32-bit integers. Sequences of equal length share a
    ``bucket``, the base-2 logarithm of the length. ``sequence_id`` runs from 0 across buckets, longest first, and
    within a bucket every ``batch_no`` except the last holds exactly ``batch_tokens`` tokens. Numbering follows
    input order, with files sorted by name, and only counts are shuffled to compute it.

    A null or empty text produces one sequence containing ``end_id``. Duplicate rows are packed separately, a null
    ``doc_id`` is preserved, other columns are ignored, and empty input returns no rows. A very long
    text produces as many full ``max_length`` sequences as it can fill.
    """
    if (
        max_length < 1
        or max_length.bit_count() != 1
        or batch_tokens < 1
        or batch_tokens % max_length
    ):
        raise ValueError(
            "max_length must be a power of two, and batch_tokens a multiple of it."
        )
    max_bucket = max_length.bit_length() - 1
    chunks_df = stored(_tokenize_and_chunk(docs, max_bucket, end_id, tokenizer_path))
    split_counts_df = checkpoint(
        aggregate(chunks_df, ["bucket", "split"], "count(*) AS size")
    )
    bucket_sizes = dict(aggregate(split_counts_df, ["bucket"], "sum(size)").collect())
    bucket_offsets_sql = ", ".join(
        f"{sum(size for other_bucket, size in bucket_sizes.items() if other_bucket > bucket)}L"
        for bucket in range(max_bucket + 1)
    )
    split_counts_df = with_running_totals(
        split_counts_df, ["bucket"], ["split"], filled="size"
    )
    index_in_bucket_sql = "(filled - size + place)"
    return join_groups(
        chunks_df, split_counts_df, ["bucket", "split"], "size"
    ).selectExpr(
        f"array({bucket_offsets_sql})[bucket] + {index_in_bucket_sql} AS sequence_id",
        "bucket",
        f"{index_in_bucket_sql} DIV shiftright({batch_tokens}L, bucket) AS batch_no",
        "doc_id",
        "start",
        "shiftleft(1L, bucket) AS length",
        "doc_tokens",
        "ids",
    )
