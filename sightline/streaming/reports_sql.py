"""Brute-force DuckDB reference queries for the expected final results of the viewer and edit streams."""

from sightline.plans.common_sql import REPORT_FIELDS, build_query

STREAM_VIEWER_REPORTS = build_query(
    f"SELECT viewer_id, {REPORT_FIELDS} FROM viewer_verdicts"
)

STREAM_REPORT_REFRESH = build_query(
    "SELECT scene_id, viewer_id, box_id, face, visible FROM merged_verdicts"
)
