"""Arrow and NumPy helpers for Python UDFs that process batches of bounded size."""

import ctypes
import pickle
import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, col, lit

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class _PickleByValue:
    """Wrapper that serializes its content with cloudpickle, including class definitions executors may not have."""

    def __init__(self, content: object):
        self._content = content

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._content),)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size, so it is sent once per executor rather than with every task."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB for the rest of the session, unless a limit is already configured.

    Each batch is copied several times on its way to Python, all off-heap, where executor memory is most limited.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "4m")


def _release_memory() -> None:
    """Return unused memory to the OS. Python workers are reused across tasks and would otherwise hold it while idle."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to binary, treating null as empty. Unlike strings, bytes reach Python even if malformed."""
    return coalesce(col(column), lit("")).cast("binary")


def decode_texts(texts: pa.Array) -> Iterator[str]:
    """Lazily decode the values of a column produced by ``to_utf8_bytes``."""
    return (text.as_py().decode(errors="replace") for text in texts)


def split_batches_by_bytes(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each chunk, excluding its last row, has fewer than ``max_bytes`` bytes in ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        chunk_ids = (np.cumsum(sizes) - sizes) // max_bytes
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, stop - start)
    _release_memory()


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def lookup_vocab_indices(
    vocabulary: pa.Array, distinct_strings: pa.Array
) -> np.ndarray:
    """Return each string's vocabulary index, or ``len(vocabulary)`` if it is out of vocabulary.

    The hash table is built on ``distinct_strings`` only, not on the vocabulary.
    """
    matches = pc.index_in(vocabulary, distinct_strings)
    indices = np.full(len(distinct_strings), len(vocabulary))
    indices[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
    return indices


def to_binary_array(data: np.ndarray | bytes, sizes: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from consecutive slices of ``data`` with the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def get_data_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a binary array. The array must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def rebatch_by_rows(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``batch_size``, preserving order. The last batch may be smaller."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= batch_size:
            combined = pa.concat_batches(buffered)
            remainder_start = len(combined) - len(combined) % batch_size
            yield from (
                combined.slice(start, batch_size)
                for start in range(0, remainder_start, batch_size)
            )
            buffered = [combined.slice(remainder_start)]
    if sum(map(len, buffered)):
        yield pa.concat_batches(buffered)
