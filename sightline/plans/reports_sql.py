"""Brute-force DuckDB SQL reference queries for the standard reports."""

from sightline.plans.common_sql import (
    BOX_FIELDS,
    REPORT_FIELDS,
    select_box_faces,
    select_occlusion_flags,
    measured,
    build_query,
)

VISIBILITY_FROM_VIEWERS = build_query(
    f"SELECT viewer_id, {REPORT_FIELDS} FROM standard_report"
)

VISIBILITY_AT = build_query(f"SELECT {REPORT_FIELDS} FROM fixed_verdicts")

VISIBILITY_LOS_ONLY = build_query(
    f"SELECT {REPORT_FIELDS} FROM (SELECT * REPLACE (NOT los_hidden AS visible) FROM fixed_verdicts)"
)

FLATTEN_REPORT = build_query(f"SELECT scene_id, {REPORT_FIELDS} FROM fixed_verdicts")

ORDER_REPORT = build_query(
    f"SELECT {REPORT_FIELDS} FROM fixed_verdicts ORDER BY box_id, face"
)

REBUILD_AND_REPORT = build_query(
    f"SELECT scene_id AS upload_id, {REPORT_FIELDS} FROM ({select_occlusion_flags('uploaded_faces', 'uploaded_faces', 'scene_id')})",
    numbered=f"""SELECT upload_id AS scene_id, row_number() OVER (PARTITION BY upload_id ORDER BY row_no) AS box_id,
        {BOX_FIELDS}
        FROM accepted_uploads""",
    uploaded_faces=measured(
        f"(SELECT *, 3::DOUBLE AS x, 3::DOUBLE AS y, 5::DOUBLE AS z FROM ({select_box_faces('numbered')}))"
    ),
)
