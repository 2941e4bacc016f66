"""Document fingerprints based on closed syncmers (Edgar, 2021), using only built-in Spark functions.

A k-mer is a sequence of k tokens. It is a closed syncmer if its s-mer (s consecutive tokens) with the
smallest hash is the first or the last. This depends only on the k-mer, so a passage has the same anchors
in every text that contains it. About 2 in ``k - s + 1`` k-mers are selected, and they cover every token.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from sightline.llm.text import let, index_range

# A token is a word, or one character of Thai, Lao, Chinese or Japanese, which are written without spaces.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{2E80}-\x{9FFF}"
_TOKEN_PATTERN = rf"r'[^\s{_UNSPACED_SCRIPT_RANGES}]+|\S'"
# An anchor is packed into a BIGINT: the k-mer's hash in the upper 32 bits, a spare bit, and its position in the lower 31.
_SPARE_BIT = f"{2**31}L"
_POSITION_MASK = f"{2**31 - 1}L"


def _is_same_kmer(anchor: str, other: str) -> str:
    return f"shiftright({anchor} ^ {other}, 32) = 0"


def anchors(text: str, k: int = 12, s: int = 2) -> Column:
    """Return the fingerprint of a text column: a sorted array with the first anchor of each distinct closed syncmer.

    An anchor's position is that of the k-mer's last token. The text is padded at both ends, so even a single
    token produces anchors. Null text and text without tokens produce an empty array.
    """
    if not 0 < s < k:
        raise ValueError("The inner length s must be positive and less than k.")
    padding = f"array_repeat('', {k - 1})"
    smer_tokens = ", ".join(f"padded[i + {offset}]" for offset in range(s))
    min_edge_hash = f"least(inner[i], inner[i + {k - s}])"
    is_closed = (
        " AND ".join(
            f"{min_edge_hash} <= inner[i + {offset}]" for offset in range(1, k - s)
        )
        or "true"
    )
    covering_smers = ", ".join(
        f"inner[i + {offset}]" for offset in (*range(0, k - s, s), k - s)
    )
    syncmer_starts = f"filter({index_range(f'IF(size(tokens) > 0, size(tokens) + {k - 1}, 0)')}, i -> {is_closed})"
    return expr(
        let(
            f"filter(chosen, (anchor, i) -> i = 0 OR NOT {_is_same_kmer('anchor', 'chosen[i - 1]')})",
            tokens=f"regexp_extract_all(coalesce({text}, ''), {_TOKEN_PATTERN}, 0)",
            padded=f"concat({padding}, tokens, {padding})",
            inner=f"transform(sequence(0, size(padded) - {s}), i -> xxhash64({smer_tokens}))",
            chosen=f"sort_array(transform({syncmer_starts}, i -> shiftleft(xxhash64({covering_smers}), 32) | i))",
        )
    )


def format_fingerprint(fingerprint: str) -> Column:
    """Format an ``anchors`` column as a string of space-separated hex values."""
    return expr(f"concat_ws(' ', transform({fingerprint}, anchor -> hex(anchor)))")


def _align_anchors(left: str, right: str) -> str:
    """Return SQL for the aligned anchors as sorted BIGINTs: ``left`` position in the high bits, ``right`` in the low."""
    match_indices = f"filter({index_range('size(merged) - 1')}, i -> {_is_same_kmer('merged[i]', 'merged[i + 1]')})"
    return let(
        "filter(shared, (pair, i) -> shifts[i] IN (0, get(shifts, i - 1), get(shifts, i + 1)))",
        merged=f"sort_array(concat({left}, transform({right}, anchor -> anchor | {_SPARE_BIT})))",
        shared=f"sort_array(transform({match_indices}, i -> shiftleft(merged[i], 32) | (merged[i + 1] & {_POSITION_MASK})))",
        shifts=f"transform(shared, pair -> shiftright(pair, 32) - (pair & {_POSITION_MASK}))",
    )


def aligned_positions(left: str, right: str) -> Column:
    """Return the ``left`` and ``right`` token positions where two ``anchors`` columns align, sorted by ``left``.

    A shared anchor is aligned if its shift in position is zero or equals that of the previous or next shared anchor.
    This matches passages at any offset while excluding isolated chance matches.
    """
    positions = f"struct(int(shiftright(pair, 32)) AS left, int(pair & {_POSITION_MASK}) AS right)"
    return expr(f"transform({_align_anchors(left, right)}, pair -> {positions})")


def fingerprint_similarity(left: str, right: str) -> Column:
    """Return the Jaccard similarity, counting only aligned anchors as shared. Equal fingerprints score 1, even if empty."""
    similarity = (
        f"coalesce(try_divide(matched, size({left}) + size({right}) - matched), 1D)"
    )
    return expr(let(similarity, matched=f"size({_align_anchors(left, right)})"))


def with_fingerprints(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "anchors",
    k: int = 12,
    s: int = 2,
) -> DataFrame:
    """Add the ``anchors`` of ``text_col`` to ``docs`` as ``output_col``, replacing any existing column of that name.

    Rows are processed independently with no shuffle, so null ids, duplicate rows and empty input pass through.
    Long texts are not truncated.
    """
    return docs.withColumn(output_col, anchors(f"`{text_col}`", k, s))
