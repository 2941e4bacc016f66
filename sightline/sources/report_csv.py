"""Parsing and formatting of exported CSV reports, stored as a table of ``file_id``, ``line_no`` and ``line_text``.

Each file has its own header, with columns in any order. Headers are reduced to one small row per file
and joined to the lines, so a single large file can be parsed in parallel.
"""

from pyspark.sql import DataFrame

from sightline.functions.csv_text import quote_field, unescape_field, split_fields
from sightline.functions.faces import (
    AXES,
    CORNER_COLUMNS,
    FACE_NAMES,
    FACE_NUMBERS,
    corner_source_column,
)
from sightline.functions.numbers import (
    are_decimals,
    filled,
    first_matching_label,
    is_invalid_number,
)
from sightline.operators.copies import deduplicate_rows
from sightline.operators.frames import filter_without_pushdown, break_codegen_stage
from sightline.operators.skew import LookupTable
from sightline.operators.visibility import REPORT_COLUMNS, VIEWER_COLUMNS

_NUMERIC_COLUMNS = (*CORNER_COLUMNS, *VIEWER_COLUMNS)
_HEADER_INDEX_COLUMNS = [f"at_{name}" for name in REPORT_COLUMNS]
HEADER = ",".join(REPORT_COLUMNS)
REPORT_SCHEMA = f"box_id BIGINT, face STRING, {', '.join(f'{name} DOUBLE' for name in _NUMERIC_COLUMNS)}, visible BOOLEAN"

_BOX_ID_PATTERN = r"\A[0-9]{1,18}\z"
# Only "true" (case-insensitive) marks a face as visible; "t" and "1" do not.
_VISIBLE_PATTERN = r"(?i)\Atrue\z"


def read_headers(lines: DataFrame) -> DataFrame:
    """Return the index of each report column and a ``header_ok`` flag for every file that has a header line.

    If a column name is duplicated, the last occurrence is used.
    """
    headers = lines.filter("line_no = 1").selectExpr("file_id", "line_text").distinct()
    return headers.selectExpr(
        "file_id",
        f"reverse({split_fields('line_text')}) AS names",
        *(
            f"size(names) - int(array_position(names, '{name}')) AS at_{name}"
            for name in REPORT_COLUMNS
        ),
        f"greatest({', '.join(_HEADER_INDEX_COLUMNS)}) AS last_place",
        "last_place < size(names) AS header_ok",
    ).drop("names")


def _join_headers(
    data_lines: DataFrame, headers: LookupTable, deduplicate: bool
) -> DataFrame:
    """Join each line to its file's header, optionally deduplicating. A shuffle join deduplicates as part of the join."""
    if deduplicate and headers.is_small:
        data_lines = deduplicate_rows(data_lines, ["file_id", "line_no"])
        deduplicate = False
    return headers.onto(data_lines, ["file_id"], "left", distinct=deduplicate).na.fill(
        0, _HEADER_INDEX_COLUMNS
    )


def parse_lines(
    data_lines: DataFrame, headers: DataFrame, deduplicate: bool = False
) -> DataFrame:
    """Parse lines into report columns and a rejection ``reason`` (null if valid), optionally dropping duplicates."""
    field_exprs = {name: f"get(fields, at_{name})" for name in REPORT_COLUMNS}
    numeric_columns_sql = ", ".join(_NUMERIC_COLUMNS)
    reason_expr = first_matching_label(
        {
            "no_header": "header_ok IS NULL",
            "bad_header": "NOT header_ok",
            "no_text": "line_text IS NULL",
            "bad_quoting": "size(fields) = 0",
            "missing_field": "size(fields) <= last_place",
            "bad_box_id": f"NOT {field_exprs['box_id']} RLIKE r'{_BOX_ID_PATTERN}'",
            "bad_number": f"NOT {are_decimals(*(field_exprs[name] for name in _NUMERIC_COLUMNS))}",
            "number_too_large": is_invalid_number(
                f"greatest(greatest({numeric_columns_sql}), -least({numeric_columns_sql}))"
            ),
        }
    )
    parsed_df = break_codegen_stage(
        _join_headers(data_lines, LookupTable(headers), deduplicate)
    ).selectExpr(
        "*",
        f"{split_fields('line_text')} AS fields",
        f"try_cast({field_exprs['box_id']} AS BIGINT) AS box_id",
        f"{unescape_field(field_exprs['face'])} AS face",
        *(
            f"try_cast({field_exprs[name]} AS DOUBLE) AS {name}"
            for name in _NUMERIC_COLUMNS
        ),
        f"{field_exprs['visible']} RLIKE r'{_VISIBLE_PATTERN}' AS visible",
        f"{reason_expr} AS reason",
    )
    return parsed_df.selectExpr(
        "file_id",
        "line_no",
        *REPORT_COLUMNS,
        "reason",
        "IF(reason IS NULL, NULL, line_text) AS line_text",
    )


def parse_reports(lines: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Parse complete files with ``parse_lines``, using each file's first line as its header."""
    return parse_lines(lines.filter("line_no > 1"), read_headers(lines), deduplicate)


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines as typed report rows."""
    return filter_without_pushdown(
        parsed_df, "reason IS NULL", ["file_id", "line_no", *REPORT_COLUMNS]
    )


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their original text and rejection reason."""
    return filter_without_pushdown(
        parsed_df, "reason IS NOT NULL", ["file_id", "line_no", "line_text", "reason"]
    )


def _concat_csv_fields(*fields: str) -> str:
    return f"concat_ws(',', {', '.join(f"coalesce(string({field}), '')" for field in fields)})"


def format_report_line() -> str:
    """Build SQL that formats a report row as a CSV line with no trailing newline. Nulls become empty fields."""
    return _concat_csv_fields(
        *(quote_field(name) if name == "face" else name for name in REPORT_COLUMNS)
    )


def format_box_lines() -> str:
    """Build SQL that formats a row from ``judge`` as six newline-terminated CSV lines, or null if ``box_id`` is null."""

    def format_face_line(face_no: int) -> str:
        numeric_columns = [
            *(
                corner_source_column(face_no, int(name[1]), name[0])
                for name in CORNER_COLUMNS
            ),
            *AXES,
        ]
        visible_expr = f"bit_get(coalesce(seen, 0), {face_no}) = 1 OR NOT {filled(*dict.fromkeys(numeric_columns))}"
        return rf"box_id, ',{FACE_NAMES[face_no]},', {_concat_csv_fields(*numeric_columns, visible_expr)}, '\n'"

    return f"concat({', '.join(map(format_face_line, FACE_NUMBERS))})"
