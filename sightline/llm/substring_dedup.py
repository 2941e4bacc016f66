"""Exact substring deduplication: remove every passage that occurs more than once in a corpus (Lee et al., 2022).

Suffixes are radix sorted up to the threshold length, and groups of equal suffixes are the repeated windows.
Partitioning suffixes by their leading bytes would shuffle hundreds of times the corpus size. Instead, the
leading digit of the sort is a window's anchor (minimizer), which is shared by equal windows and by most
adjacent ones, so a whole run of suffixes is shuffled as one short string.

1. Count the anchors without shuffling any text. A bucket with one member needs no sort: its windows are unique.
2. Fetch the bytes of the remaining runs and deduplicate them.
3. Split each oversized bucket into shards. Each shard keeps at most two copies of a window and re-anchors the
   windows where they differ from a sample of the bucket. Content missing from the sample is rare, so the new
   buckets are small.
4. Sort each bucket's suffixes by their bytes, one digit at a time.

Each step passes on deduplicated data, so a group of duplicates is only ever counted, however large it is.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sightline.llm.batches import (
    to_binary_array,
    split_batches_by_bytes,
    get_data_and_offsets,
    concat_ranges,
    to_utf8_bytes,
)
from sightline.llm.rows import stored
from sightline.llm.suffix_sort import (
    DIGIT_BYTES,
    split_into_anchor_runs,
    compute_ngram_hashes,
    find_unique_windows,
)
from sightline.llm.text import let, index_range
from sightline.operators.frames import aggregate, repartition_by_keys, union
from sightline.operators.skew import LookupTable
from sightline.settings import Setting

# Buckets whose distinct runs exceed this many bytes are split before sorting.
BUCKET_BYTES = Setting("spark.sightline.llm.bucketBytes", 1 << 18)
# Maximum windows per segment. Longer texts are split into overlapping segments.
SEGMENT_WINDOWS = Setting("spark.sightline.llm.segmentWindows", 1 << 19)

_FIRST_ANCHOR_BYTES = 32
_BYTES_AT_ONCE = 1 << 18
# Rows that share this key have the same text, and therefore the same result.
_KEY = ["id_hash", "text_hash"]
_PLACE = "id_hash BIGINT, text_hash BIGINT, start BIGINT"
_RUN = f"{_PLACE}, bytes BINARY, copies BIGINT, anchor BIGINT"
# Ratio of shard size to sample size. An oversized bucket's sample is replicated to all of its shards.
_SHARD_TO_SAMPLE = 8


def _to_corpus_positions(
    batch: pa.RecordBatch, row_indices: np.ndarray, offsets: np.ndarray
) -> dict:
    """Convert offsets within the given rows to corpus positions: the document key and ``start``."""
    return {key: batch[key].take(row_indices) for key in _KEY} | {
        "start": batch["start"].to_numpy()[row_indices] + offsets
    }


def _complement_spans(spans: str, start: str, stop: str) -> str:
    """Return SQL for the gaps that sorted, disjoint ``spans`` leave in the range ``[start, stop)``."""
    gap_starts = f"concat(array({start}), {spans}.stop)"
    gap_stops = f"concat({spans}.start, array({stop}))"
    return f"filter(zip_with({gap_starts}, {gap_stops}, (a, b) -> struct(a AS start, b AS stop)), gap -> gap.start < gap.stop)"


def _find_candidate_ranges(
    segments: DataFrame, width: int, anchor_width: int
) -> DataFrame:
    """Return the segment ranges that may be duplicated: those whose windows have an anchor that also occurs elsewhere."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "bytes", 4 * _BYTES_AT_ONCE):
            runs = split_into_anchor_runs(
                *get_data_and_offsets(batch["bytes"]), width, anchor_width
            )
            run_columns = {
                "windows": runs.windows,
                "anchor": runs.anchor,
                "anchor_places": runs.anchor_places,
            }
            yield pa.record_batch(
                _to_corpus_positions(batch, runs.string, runs.start) | run_columns
            )

    runs = segments.mapInArrow(
        extract_anchors,
        f"{_PLACE}, windows BIGINT, anchor BIGINT, anchor_places BIGINT",
    )
    run_aggs = (f"max({column}) AS {column}" for column in (*_KEY, "start", "windows"))
    unique_runs = aggregate(
        runs, ["anchor"], "sum(anchor_places) AS total", *run_aggs
    ).filter("total = 1")
    segment_keys = [*_KEY, "start"]
    runs_by_segment = unique_runs.selectExpr(
        *_KEY,
        f"start - start % {SEGMENT_WINDOWS.of(segments)} AS start",
        "start AS first",
        "windows",
    )
    unique_spans = aggregate(
        repartition_by_keys(runs_by_segment, *segment_keys),
        segment_keys,
        "sort_array(collect_list(struct(first AS start, first + windows AS stop))) AS cleared",
    )
    gaps_expr = _complement_spans(
        "coalesce(cleared, array())", "start", f"start + length(bytes) - {width - 1}"
    )
    candidates = segments.join(
        unique_spans.hint("merge"), segment_keys, "left"
    ).selectExpr("*", f"explode({gaps_expr}) AS gap")
    bytes_expr = (
        f"substring(bytes, gap.start - start + 1, gap.stop - gap.start + {width - 1})"
    )
    return candidates.selectExpr(
        *_KEY, "gap.start AS start", f"{bytes_expr} AS bytes", "1L AS copies"
    )


def _extract_substrings(
    batch: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
) -> pa.RecordBatch:
    """Extract byte ranges from the given rows into a new batch, with one row per range."""
    data, offsets = get_data_and_offsets(batch["bytes"])
    substrings = to_binary_array(
        data[concat_ranges(offsets[row_indices] + starts, sizes)], sizes
    )
    return pa.record_batch(
        _to_corpus_positions(batch, row_indices, starts)
        | {"bytes": substrings, "copies": batch["copies"].take(row_indices)}
    )


def _split_into_runs(
    batches: Iterator[pa.RecordBatch],
    width: int,
    anchor_width: int,
    common_hashes: Sequence[int] = (),
) -> Iterator[pa.RecordBatch]:
    # Longer anchors produce shorter runs with more overlap, so shrink the input batches to compensate.
    for batch in split_batches_by_bytes(
        batches, "bytes", 1 + _BYTES_AT_ONCE * (width - anchor_width + 1) // width
    ):
        runs = split_into_anchor_runs(
            *get_data_and_offsets(batch["bytes"]), width, anchor_width, common_hashes
        )
        substrings = _extract_substrings(
            batch, runs.string, runs.start, runs.windows + width - 1
        )
        yield substrings.append_column("anchor", pa.array(runs.anchor))


def _find_unique_ranges(
    runs: pa.RecordBatch, width: int, with_witnesses: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the run index, offset in the run and window count of each contiguous range from ``find_unique_windows``."""
    data, offsets = get_data_and_offsets(runs["bytes"])
    window_counts = np.diff(offsets) - width + 1
    buckets = np.repeat(runs["anchor"].to_numpy(), window_counts)
    positions = find_unique_windows(
        data, concat_ranges(offsets[:-1], window_counts), buckets, width, with_witnesses
    )
    range_starts = np.flatnonzero(np.diff(positions, prepend=-2) != 1)
    run_indices = np.searchsorted(offsets, positions[range_starts], "right") - 1
    return (
        run_indices,
        positions[range_starts] - offsets[run_indices],
        np.diff(range_starts, append=len(positions)),
    )


def _split_oversized_buckets(
    oversized_runs: DataFrame, width: int, anchor_width: int
) -> DataFrame:
    """Re-anchor the runs of buckets of ``load`` bytes each. A run yields about one new run, regardless of bucket size."""

    def reanchor_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.concat_batches(list(batches))
        sample = shard.filter(shard["is_sample"])
        runs = shard.filter(pc.invert(shard["is_sample"]))
        if len(runs):
            sample_bytes = np.frombuffer(
                b"".join(sorted(sample["bytes"].to_pylist())), np.uint8
            )
            run_indices, starts, window_counts = _find_unique_ranges(
                runs, width, with_witnesses=True
            )
            substrings = _extract_substrings(
                runs, run_indices, starts, window_counts + width - 1
            )
            yield from _split_into_runs(
                [substrings],
                width,
                anchor_width,
                np.sort(compute_ngram_hashes(sample_bytes, anchor_width - 1)),
            )

    max_bucket_bytes = BUCKET_BYTES.of(oversized_runs)
    num_shards = f"ceil(load / {max_bucket_bytes})"
    sharded = oversized_runs.selectExpr(
        "*", f"pmod(hash(bytes), {num_shards}) AS shard", "false AS is_sample"
    )
    sample = oversized_runs.filter(
        f"pmod(xxhash64(bytes), load) < {max_bucket_bytes // _SHARD_TO_SAMPLE}"
    ).selectExpr(
        "*", f"explode(sequence(0L, {num_shards} - 1)) AS shard", "true AS is_sample"
    )
    return (
        repartition_by_keys(union([sharded, sample]), "anchor", "shard")
        .groupBy("anchor", "shard")
        .applyInArrow(reanchor_shard, _RUN)
    )


def _distinct(runs: DataFrame) -> DataFrame:
    """Deduplicate runs and sum their ``copies``. The position is only meaningful when ``copies`` is 1."""
    position_aggs = (f"max({column}) AS {column}" for column in (*_KEY, "start"))
    return stored(
        aggregate(runs, ["anchor", "bytes"], "sum(copies) AS copies", *position_aggs)
    )


def _build_balanced_buckets(
    candidates: DataFrame, width: int, anchor_width: int
) -> DataFrame:
    """Split the candidates into runs, bucketed by anchor so that equal windows share a bucket and buckets stay small.

    The runs contain every unique window once and every repeated window at least twice.
    """
    small_buckets = []
    initial_anchor_width = anchor_width
    runs = _distinct(
        candidates.mapInArrow(
            lambda batches: _split_into_runs(batches, width, initial_anchor_width), _RUN
        )
    )
    while anchor_width < width:
        bucket_sizes = aggregate(runs, ["anchor"], "sum(length(bytes)) AS load")
        oversized_buckets = LookupTable(
            bucket_sizes.filter(col("load") > BUCKET_BYTES.of(runs))
        )
        if not oversized_buckets.rows:
            break
        flagged = oversized_buckets.onto(runs, ["anchor"], "left")
        # Widen the anchor each round, up to the full window, so that low-entropy text is eventually split too.
        anchor_width = min(
            2 * anchor_width if small_buckets else anchor_width + 1, width
        )
        small_buckets.append(flagged.filter("load IS NULL").drop("load"))
        runs = _distinct(
            _split_oversized_buckets(
                flagged.filter("load IS NOT NULL"), width, anchor_width
            )
        )
    return union([*small_buckets, runs])


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup runs sorted by anchor into small batches without splitting a bucket across batches."""
    pending = []
    for batch in split_batches_by_bytes(batches, "bytes", _BYTES_AT_ONCE):
        runs = pa.concat_batches([*pending, batch])
        anchors = runs["anchor"].to_numpy()
        last_bucket_start = np.searchsorted(anchors, anchors[-1])
        if last_bucket_start:
            yield runs.slice(0, last_bucket_start)
        pending = [runs.slice(last_bucket_start)]
    yield from pending


def _find_unique_spans(runs: DataFrame, width: int) -> DataFrame:
    """Sort the suffixes of each bucket and return the ranges of unique windows."""

    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_bucket(batches):
            run_indices, starts, window_counts = _find_unique_ranges(
                batch, width, with_witnesses=False
            )
            spans = _to_corpus_positions(batch, run_indices, starts) | {
                "windows": window_counts
            }
            yield pa.record_batch(spans).filter(
                batch["copies"].to_numpy()[run_indices] == 1
            )

    return (
        repartition_by_keys(runs, "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(sort_buckets, f"{_PLACE}, windows BIGINT")
    )


def _find_repeated_spans(texts: DataFrame, width: int) -> DataFrame:
    """Return the maximal byte ``spans`` covered by repeated windows, for each text with candidate ranges."""
    stride = SEGMENT_WINDOWS.of(texts)
    segments = (
        texts.filter(f"length(bytes) >= {width}")
        .selectExpr(
            "*", f"explode(sequence(0L, length(bytes) - {width}, {stride})) AS start"
        )
        .selectExpr(
            *_KEY,
            "start",
            f"substring(bytes, start + 1, {stride + width - 1}) AS bytes",
        )
    )
    anchor_width = min(_FIRST_ANCHOR_BYTES, max(DIGIT_BYTES, width // 2))
    candidates = stored(_find_candidate_ranges(segments, width, anchor_width))
    unique_spans = _find_unique_spans(
        _build_balanced_buckets(candidates, width, anchor_width), width
    )
    # Unique ranges lie inside candidate ranges, so their sorted endpoints alternately open and close repeated ranges.
    # Duplicate rows share a key, so collect_set is needed to count their candidate ranges only once.
    candidate_spans = candidates.selectExpr(
        *_KEY, "start", f"length(bytes) - {width - 1}L AS windows", "true AS is_suspect"
    )
    distinct_ranges = (
        "collect_set(struct(is_suspect, array(start, start + windows) AS ends))"
    )
    endpoints = aggregate(
        union([candidate_spans, unique_spans]),
        _KEY,
        f"sort_array(flatten({distinct_ranges}.ends)) AS ends",
    )
    byte_span = f"struct(ends[2 * i] AS start, ends[2 * i + 1] + {width - 1} AS stop)"
    merged_spans = let(
        "zip_with(opening, closing, (a, b) -> struct(a.start AS start, b.stop AS stop))",
        covers=f"transform({index_range('int(size(ends) / 2)')}, i -> {byte_span})",
        hits=f"filter(covers, hit -> hit.stop - hit.start >= {width})",
        opening="filter(hits, (hit, i) -> coalesce(hit.start > get(hits, i - 1).stop, true))",
        closing="filter(hits, (hit, i) -> coalesce(hit.stop < get(hits, i + 1).start, true))",
    )
    return stored(endpoints.selectExpr(*_KEY, f"{merged_spans} AS spans"))


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes. Occurrences may be in the same document and may overlap, but never
    cross a document boundary. All occurrences are removed, including the first. The result is exact: hashes
    are only used for bucketing, and equality is checked on the bytes.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as byte offsets ``start``
    and ``stop``, and the ``kept`` bytes, which may begin or end mid-character. Null text is treated as empty.
    Duplicate rows count as repeats of each other. Null ids are preserved, other columns are ignored, and empty
    input returns no rows. Very long texts are processed in segments, at a cost linear in their length.
    """
    if min_bytes < DIGIT_BYTES:
        raise ValueError(f"min_bytes must be at least {DIGIT_BYTES}.")
    texts = docs.select("doc_id", to_utf8_bytes("text").alias("bytes")).selectExpr(
        "*", "xxhash64(doc_id) AS id_hash", "xxhash64(bytes) AS text_hash"
    )
    with_spans = texts.join(
        _find_repeated_spans(texts, min_bytes).hint("merge"), _KEY, "left"
    ).selectExpr(
        "doc_id",
        "bytes",
        "bigint(length(bytes)) AS n_bytes",
        "coalesce(spans, array()) AS spans",
    )
    gap_text = "string(substring(whole, gap.start + 1, gap.stop - gap.start))"
    kept_expr = let(
        f"binary(concat_ws('', transform({_complement_spans('spans', '0L', 'n_bytes')}, gap -> {gap_text})))",
        whole="bytes",
    )
    return with_spans.selectExpr("doc_id", "n_bytes", "spans", f"{kept_expr} AS kept")
