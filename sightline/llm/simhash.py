"""Near-duplicate document detection using the Hamming distance between SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Sequence
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr

from sightline.llm.rows import join_groups, keyed, fetch_rows_by_key, stored
from sightline.llm.text import index_range, words
from sightline.operators.frames import (
    aggregate,
    filter_without_pushdown,
    repartition_by_keys,
    union,
)
from sightline.operators.graphs import connected_components
from sightline.operators.skew import LookupTable, join_group_attributes
from sightline.settings import Setting

# Maximum number of fingerprints per signature to compare pairwise. Larger buckets are split further.
SIGNATURE_ROWS = Setting("spark.sightline.llm.signatureRows", 2000)
_FINGERPRINT_BITS = 64


def _majority_bits(hash_lists: pa.Array) -> pa.Array:
    """Return, for each list of hashes, the bits that are set in more than half of them."""
    hashes = hash_lists.values.to_numpy()
    majority = np.zeros((len(hash_lists), _FINGERPRINT_BITS), bool)
    for row, (start, stop) in enumerate(pairwise(hash_lists.offsets.to_pylist())):
        bits = np.unpackbits(hashes[start:stop].view(np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        majority[row] = bits.sum(axis=0, dtype=np.uint32) > (stop - start) // 2
    return pa.array(np.packbits(majority).view(np.int64))


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return each document's ``row_key`` and its SimHash fingerprint as ``bits``."""
    # On ASCII text, lower() is equivalent to translate() and much faster.
    translated = f"translate(row.text, '{ascii_uppercase}', '{ascii_lowercase}')"
    lowercased = (
        f"IF(octet_length(row.text) = length(row.text), lower(row.text), {translated})"
    )
    tokenized = keyed(docs).selectExpr("row_key", f"{words(lowercased)} AS words")
    shingle = f"concat_ws(' ', {', '.join(f'get(words, i + {offset})' for offset in range(shingle_words))})"
    num_shingles = f"greatest(size(words) - {shingle_words - 1}, least(size(words), 1))"
    # explode() keeps the lambda out of the Python UDF's argument, where Spark 4.1 cannot plan it.
    hashed = tokenized.selectExpr(
        "row_key",
        f"explode(array(transform({index_range(num_shingles)}, i -> xxhash64({shingle}))))",
    )
    return hashed.select(
        "row_key", arrow_udf(_majority_bits, "BIGINT")("col").alias("bits")
    )


def _segment_exprs(bits_col: str, widths: Sequence[int]) -> list[tuple[str, str]]:
    """Return two SQL expressions per segment of ``bits_col``: its value, and the remaining bits packed together."""
    segments, offset = [], 0
    for width in widths:
        value = f"shiftrightunsigned(shiftleft({bits_col}, {_FINGERPRINT_BITS - offset - width}), {_FINGERPRINT_BITS - width})"
        high_bits = (
            f"shiftleft(shiftrightunsigned({bits_col}, {offset + width}), {offset})"
            if offset + width < _FINGERPRINT_BITS
            else "0L"
        )
        segments.append((value, f"{high_bits} | ({bits_col} & {2**offset - 1}L)"))
        offset += width
    return segments


def _explode_segments(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode ``rest`` into one row per segment. ``route`` encodes the segments chosen so far, one digit per level."""
    segment_structs = ", ".join(
        f"struct(route * {len(widths) + 1} + {i + 1}, {widths[i]}, {value}, {remaining_bits})"
        for i, (value, remaining_bits) in enumerate(_segment_exprs("rest", widths))
    )
    passthrough_cols = ("bits", "signature", "hidden", "opened")
    return df.selectExpr(
        *passthrough_cols,
        f"inline(array({segment_structs})) AS (route, width, value, rest)",
    )


def _explode_wildcard_variants(segments: DataFrame) -> DataFrame:
    """Extend ``signature`` with the exact segment and with each single-bit wildcard variant, one row for each."""
    with_positions = segments.selectExpr(
        "*", "explode(sequence(-1, width - 1)) AS place"
    )
    with_wildcards = with_positions.selectExpr(
        "*", "IF(place < 0, 0L, shiftleft(1L, place)) AS wildcard"
    )
    return with_wildcards.withColumn(
        "signature", expr("xxhash64(signature, route, place, value | wildcard)")
    )


def _join_and_verify_candidates(
    signatures: DataFrame, widths_by_level: Sequence[Sequence[int]], max_distance: int
) -> DataFrame:
    """Self-join on signatures whose ``hidden`` bits differ at every wildcard, keeping pairs within ``max_distance``.

    To avoid duplicates, a pair is emitted only for the route that chooses, at each level, the first segment
    in which the pair differs by at most one bit.
    """
    left = signatures.filter("hidden <= (hidden ^ opened)").selectExpr(
        "xxhash64(signature, hidden ^ opened) AS meeting",
        "bits AS a",
        "route",
        "opened",
    )
    right = signatures.filter("hidden >= (hidden ^ opened)").selectExpr(
        "xxhash64(signature, hidden) AS meeting", "bits AS b"
    )
    candidates = repartition_by_keys(left, "meeting").join(
        repartition_by_keys(right, "meeting").hint("merge"), "meeting"
    )
    close_pairs = candidates.filter(
        f"(a < b OR opened > 0) AND bit_count(a ^ b) BETWEEN 1 AND {int(max_distance)}"
    )
    with_routes = close_pairs.selectExpr(
        "a", "b", "route", "0L AS first_route", "a ^ b AS differing"
    )
    for widths in widths_by_level:
        when_clauses = " ".join(
            f"WHEN bit_count({value}) <= 1 THEN struct(first_route * {len(widths) + 1} + {i + 1}, {remaining_bits})"
            for i, (value, remaining_bits) in enumerate(
                _segment_exprs("differing", widths)
            )
        )
        step_expr = f"CASE WHEN first_route = route THEN struct(route + 0, 0L) {when_clauses} END"
        with_routes = with_routes.selectExpr(
            "a", "b", "route", f"{step_expr} AS step"
        ).selectExpr(
            "a", "b", "route", "step.col1 AS first_route", "step.col2 AS differing"
        )
    return filter_without_pushdown(
        with_routes, "first_route = route", ["least(a, b) AS a", "greatest(a, b) AS b"]
    )


def find_close_pairs(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Return each pair ``a < b`` of the distinct ``bits`` within Hamming distance ``max_distance``, exactly once.

    When split into ``max_distance // 2 + 1`` segments, such a pair differs by at most one bit in some segment,
    so it shares that segment or one of its wildcard variants. Potentially oversized buckets are split
    recursively on the remaining bits until every bucket is small. There are no false negatives.
    """
    num_segments, remaining_width = max_distance // 2 + 1, _FINGERPRINT_BITS
    initial_cols = (
        f"0L AS {name}" for name in ("signature", "route", "hidden", "opened")
    )
    signatures = repartition_by_keys(fingerprints, "bits").selectExpr(
        "bits", "bits AS rest", *initial_cols
    )
    widths_by_level, small_buckets = [], []
    while remaining_width >= 2 * num_segments:
        widths_by_level.append(
            [
                (remaining_width + segment) // num_segments
                for segment in range(num_segments)
            ]
        )
        segments, remaining_width = _explode_segments(
            signatures, widths_by_level[-1]
        ), remaining_width - min(widths_by_level[-1])
        signatures = _explode_wildcard_variants(segments).selectExpr(
            *("bits", "rest", "signature", "route"),
            "2 * hidden + bit_count(value & wildcard) AS hidden",
            "2 * opened + bit_count(wildcard) AS opened",
        )
        # A wildcard variant covers two segment values, so counting values is enough to detect hot keys.
        value_counts = aggregate(
            segments, ["signature", "route", "width", "value"], "count(*) AS sharing"
        )
        frequent_values = value_counts.filter(
            2 * col("sharing") > SIGNATURE_ROWS.of(signatures)
        )
        hot_keys = LookupTable(
            aggregate(
                _explode_wildcard_variants(frequent_values),
                ["signature"],
                "max(sharing) AS sharing",
            )
        )
        if not hot_keys.rows:
            break
        flagged = hot_keys.onto(signatures, ["signature"], "left")
        small_buckets.append(flagged.filter("sharing IS NULL"))
        signatures = stored(flagged.filter("sharing IS NOT NULL").drop("sharing"))
    return _join_and_verify_candidates(
        union([*small_buckets, signatures]), widths_by_level, max_distance
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``bits`` of each ``row_key``, and each distinct fingerprint's group representative and group size."""
    fingerprints = stored(_compute_fingerprints(docs, shingle_words))
    nulls_last = "struct(row_key.doc_id IS NULL AS nameless, row_key)"
    distinct_fingerprints = stored(
        aggregate(
            fingerprints,
            ["bits"],
            "count(*) AS copies",
            f"min({nulls_last}) AS first_copy",
        )
    )
    components = connected_components(
        find_close_pairs(distinct_fingerprints, max_distance)
    ).toDF("bits", "component")
    members = distinct_fingerprints.join(components, "bits", "left").withColumn(
        "component", coalesce("component", "bits")
    )
    groups = aggregate(
        members,
        ["component"],
        "min(first_copy).row_key AS keeper",
        "sum(copies) AS group_size",
    )
    return fingerprints, join_group_attributes(members, groups, ["component"]).select(
        "bits", "copies", "keeper", "group_size"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each document's hex ``fingerprint``, ``component_id`` and ``group_size``.

    A fingerprint is the bitwise majority of the XXH64 hashes of the text's shingles of ``shingle_words``
    words, with A-Z lowercased. A text with fewer words is a single shingle. Fingerprints within Hamming distance
    ``max_distance`` are linked, and ``component_id`` is the smallest ``doc_id`` in the connected component.
    Fingerprints are deduplicated before the search.

    Returns one row per input row, including duplicates. Null texts and texts without words have fingerprint
    zero. Rows with a null ``doc_id`` are grouped normally; ``component_id`` is null only if all ids in the group are.
    Other columns are ignored, and empty input returns no rows. Long texts are not truncated.
    """
    fingerprints, groups = _cluster_fingerprints(
        docs.select("doc_id", "text"), shingle_words, max_distance
    )
    return join_groups(fingerprints, groups, ["bits"], "copies").selectExpr(
        "row_key.doc_id AS doc_id",
        "lower(lpad(hex(bits), 16, '0')) AS fingerprint",
        "keeper.doc_id AS component_id",
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, the one with the smallest id, per ``find_near_duplicate_groups`` group, with all columns."""
    _, groups = _cluster_fingerprints(docs, shingle_words, max_distance)
    return fetch_rows_by_key(
        docs, groups.selectExpr("keeper AS row_key").distinct()
    ).select("row.*")
