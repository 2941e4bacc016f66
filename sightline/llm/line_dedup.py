"""Remove boilerplate lines, such as menus, banners and footers, that repeat across a site's pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from sightline.llm.rows import join_groups, keyed
from sightline.llm.text import has_word, let, split_lines, index_range
from sightline.operators.frames import aggregate


def _find_boilerplate_lines(
    pages_df: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the ``host``, ``line_hash`` and ``pages_with_line`` count of each boilerplate line."""
    distinct_lines_df = pages_df.selectExpr(
        "host", f"explode(array_distinct({split_lines('text')})) AS line"
    )
    hashed_df = distinct_lines_df.filter(has_word("line")).selectExpr(
        "host", "xxhash64(line) AS line_hash"
    )
    line_counts_df = aggregate(
        hashed_df, ["host", "line_hash"], "count(*) AS pages_with_line"
    )
    host_counts_df = aggregate(pages_df, ["host"], "count(*) AS host_pages")
    candidates_df = join_groups(
        line_counts_df.filter(col("pages_with_line") >= min_pages),
        host_counts_df,
        ["host"],
        "host_pages",
    )
    return candidates_df.filter(
        col("pages_with_line") / col("host_pages") > max_ratio
    ).drop("host_pages")


def drop_boilerplate(
    docs: DataFrame, host: str = "source", max_ratio: float = 0.01, min_pages: int = 3
) -> DataFrame:
    """Remove lines that appear on more than ``max_ratio`` of the pages of their ``host``.

    Rewrites ``text`` and adds ``n_lines_removed``, replacing any column of that name. Lines are split on line
    feeds and matched exactly within each host, using a 64-bit hash. A line is counted once per page, but once
    flagged, all its occurrences on that host are removed. It must also appear on at least ``min_pages`` pages,
    which prevents small hosts from losing all their content. Blank lines are kept.

    Each row is one page and is preserved, even if it is a duplicate or its text ends up empty. Null hosts are
    grouped as one host. A null text counts as a page and stays null. Other columns pass through regardless of
    their names, and empty input returns no rows. Very long texts are checked in full. Detection shuffles only
    hashes, and the texts are shuffled once.
    """
    keyed_df = keyed(docs)
    pages_df = keyed_df.select(
        "row_key", struct(col("row")[host].alias("name")).alias("host"), "row.text"
    )
    lines_df = pages_df.selectExpr(
        "row_key", "host", f"posexplode({split_lines('text')}) AS (line_no, line)"
    )
    matches_df = join_groups(
        lines_df.selectExpr(
            "row_key", "host", "line_no", "xxhash64(line) AS line_hash"
        ),
        _find_boilerplate_lines(pages_df, max_ratio, min_pages),
        ["host", "line_hash"],
        "pages_with_line",
    )
    removals_df = aggregate(matches_df, ["row_key"], "collect_set(line_no) AS removed")
    cleaned_text_sql = let(
        rf"array_join(transform(array_except({index_range('size(parts)')}, removed), i -> parts[i]), '\n')",
        parts=split_lines("row.text"),
    )
    cleaned_row = (
        col("row")
        .withField("text", expr(f"IF(removed IS NULL, row.text, {cleaned_text_sql})"))
        .withField("n_lines_removed", expr("bigint(coalesce(array_size(removed), 0))"))
    )
    return (
        keyed_df.join(removals_df.hint("merge"), "row_key", "left")
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )
