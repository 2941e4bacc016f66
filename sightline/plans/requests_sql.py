"""Brute-force DuckDB SQL reference query for the outcomes of report requests."""

from sightline.plans.common_sql import (
    IS_NUMBER,
    format_each,
    select_occlusion_flags,
    measured,
    build_query,
)

RUN_VIEW_REQUESTS = build_query(
    """SELECT run_id, scene_id, CASE WHEN rules IS NULL THEN 'rejected' ELSE 'done' END AS status, rules AS rule_set,
        x AS viewer_x, y AS viewer_y, z AS viewer_z, faces, visible_faces
    FROM (SELECT DISTINCT run_id, scene_id FROM view_runs)
    LEFT JOIN valid_runs USING (run_id, scene_id) LEFT JOIN run_counts USING (run_id)""",
    valid_runs=f"""SELECT DISTINCT run_id, scene_id, coalesce(rule_set, 'both') AS rules,
        coalesce(TRY_CAST(viewer_x AS DOUBLE), 3) AS x,
        coalesce(TRY_CAST(viewer_y AS DOUBLE), 3) AS y,
        coalesce(TRY_CAST(viewer_z AS DOUBLE), 5) AS z
        FROM view_runs WHERE coalesce(rule_set, 'both') IN ('both', 'los')
        AND {format_each(IS_NUMBER, "viewer_x, viewer_y, viewer_z", " AND ")}""",
    run_faces=measured("valid_runs JOIN all_faces USING (scene_id)"),
    run_counts=f"""SELECT run_id, count(face) AS faces,
        count(*) FILTER (visible OR r.rules = 'los' AND NOT los_hidden) AS visible_faces
        FROM valid_runs r LEFT JOIN ({select_occlusion_flags("run_faces", "run_faces", "run_id")}) USING (run_id) GROUP BY run_id""",
)
