"""DuckDB reference query for the expected final result of the streaming report import."""

from sightline.plans.common_sql import REPORT_FIELDS, format_each, build_query

STREAM_REPORT_IMPORT = build_query(
    f"""SELECT l.file_id,
        l.file_id IN (SELECT file_id FROM header_places
        WHERE {format_each("at_{0} IS NOT NULL", REPORT_FIELDS, " AND ")}) AS header_ok,
        count(*) FILTER (visible) AS visible_meshes, count(*) FILTER (NOT visible) AS hidden_meshes,
        count(*) FILTER (l.line_no > 1 AND visible IS NULL) AS rejected_lines, min(r.line_no) AS marker_line_no
    FROM split_lines l LEFT JOIN report_rows r ON r.file_id = l.file_id AND r.line_no = l.line_no GROUP BY l.file_id"""
)
