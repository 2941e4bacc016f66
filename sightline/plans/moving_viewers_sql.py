"""Brute-force DuckDB SQL reference queries for the moving viewer jobs."""

from sightline.plans.common_sql import format_each, build_query

FACE_EXPOSURE_TIME = build_query(
    """SELECT scene_id, box_id, face, count(*) AS point_count, count(DISTINCT track_id) AS track_count,
        sum(CASE WHEN micros_after <= 60000000 THEN micros_after ELSE 0 END) / 1e6 AS exposure_seconds
    FROM close_verdicts WHERE NOT los_hidden GROUP BY ALL"""
)

BOX_VIEW_SPELLS = build_query(
    """SELECT track_id, box_id, arg_min(point_id, step) AS first_point_id, min(recorded_at) AS started_at,
        max(recorded_at) AS ended_at, count(*) AS point_count
    FROM (SELECT *, sum(is_first) OVER (PARTITION BY track_id, box_id ORDER BY step) AS spell FROM flagged)
    GROUP BY track_id, box_id, spell""",
    flagged="""SELECT *, CASE WHEN lag(step) OVER (PARTITION BY track_id, box_id ORDER BY step) = step - 1
        AND micros_before <= 60000000 THEN 0 ELSE 1 END AS is_first
        FROM (SELECT DISTINCT track_id, box_id, point_id, recorded_at, step, micros_before
            FROM close_verdicts WHERE NOT los_hidden)""",
)

VIEWPOINT_CLEARANCE = build_query(
    """SELECT point_id, scene_id, first(box_id ORDER BY gap, box_id) AS nearest_box_id, sqrt(min(gap)) AS clearance,
        coalesce(bool_or(is_inside), false) AS inside
    FROM located_points LEFT JOIN gaps USING (point_id) GROUP BY ALL""",
    gaps=f"""SELECT point_id, box_id,
        {format_each("pow({0} - least(greatest({0}, {0}_min), {0}_max), 2)", "x, y, z", " + ")} AS gap,
        {format_each("{0} > {0}_min AND {0} < {0}_max", "x, y, z", " AND ")} AS is_inside
        FROM located_points JOIN solid_boxes USING (scene_id)""",
)
