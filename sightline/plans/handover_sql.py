"""DuckDB SQL reference queries for the contents of exported scene files, view models and images."""

from sightline.plans.common_sql import (
    BOX_FIELDS,
    CORNER_FIELDS,
    MATERIAL_EXPR,
    REPORT_FIELDS,
    select_box_faces,
    select_occlusion_flags,
    measured,
    build_query,
)

EXPORT_SCENE_FILES = build_query(f"""SELECT 'scene_' || scene_id || '.csv' AS file_name,
        1 + row_number() OVER (PARTITION BY scene_id ORDER BY box_id, face) AS line_no, {REPORT_FIELDS}
    FROM fixed_verdicts""")

PUBLISH_SCENE_CHANGES = build_query(
    """SELECT scene_id, CASE WHEN NOT bool_or(was_there) THEN 'added' WHEN NOT bool_or(is_there) THEN 'emptied'
            WHEN bool_and(was_there AND is_there) THEN 'unchanged' ELSE 'changed' END AS status,
        'scene_' || scene_id || '.csv' AS file_name, coalesce(max(lines), 0) AS faces,
        coalesce(max(visible_lines), 0) AS visible_faces
    FROM either_state LEFT JOIN file_sizes USING (scene_id) GROUP BY scene_id""",
    either_state=f"""SELECT scene_id, bool_or(NOT edited) AS was_there, bool_or(edited) AS is_there
        FROM (SELECT *, false AS edited FROM tidy_boxes UNION ALL BY NAME SELECT *, true AS edited FROM merged_boxes)
        GROUP BY scene_id, box_id, {BOX_FIELDS}""",
    final_faces=measured(
        f"({select_box_faces('merged_boxes')}), (SELECT 3::DOUBLE AS x, 3::DOUBLE AS y, 5::DOUBLE AS z)"
    ),
    file_sizes=f"""SELECT scene_id, count(*) AS lines, count(*) FILTER (visible) AS visible_lines
        FROM ({select_occlusion_flags("final_faces", "final_faces", "scene_id")}) GROUP BY scene_id""",
)

EXPORT_VIEW_MODELS = build_query(
    f"""SELECT 'view_' || viewer_id || '.obj' AS file_name, object_name, {CORNER_FIELDS}, radius, material,
        (material = 'NotVisibleMaterial')::DOUBLE AS r, (material = 'VisibleMaterial')::DOUBLE AS g,
        (material = 'ViewerMaterial')::DOUBLE AS b, 1::DOUBLE AS a
    FROM (
        SELECT viewer_id, 'Box_' || box_id || '_' || face AS object_name, {CORNER_FIELDS}, {MATERIAL_EXPR} AS material
        FROM standard_report WHERE d2 IS NOT NULL
        UNION ALL BY NAME
        SELECT DISTINCT viewer_id, 'Viewer' AS object_name, round(x, 6) AS x1, round(y, 6) AS y1, round(z, 6) AS z1,
            0.1::DOUBLE AS radius, 'ViewerMaterial' AS material
        FROM standard_report WHERE x + y + z IS NOT NULL)"""
)

_PIXEL_RANGE = "unnest(range(floor({0}_min - z_max / 2)::BIGINT - 1, ceil({0}_max - z_min / 2)::BIGINT + 1)) AS p{0}"

RENDER_SCENE_IMAGES = build_query(
    f"""SELECT scene_id, px, py, box_id, face, hit_z, {MATERIAL_EXPR} AS material
    FROM first_entries JOIN fixed_verdicts USING (scene_id, box_id, face)""",
    pixel_columns=f"SELECT *, {_PIXEL_RANGE.format('x')} FROM solid_boxes",
    pixels_around=f"SELECT *, {_PIXEL_RANGE.format('y')} FROM pixel_columns",
    first_entries="""SELECT scene_id, px, py, box_id, 2 * (x_max - px) - 1 AS z_right, 2 * (y_max - py) - 1 AS z_front,
            least(z_max, z_right, z_front) AS hit_z,
            CASE hit_z WHEN z_front THEN 'front' WHEN z_right THEN 'right' ELSE 'top' END AS face
        FROM pixels_around WHERE hit_z > greatest(z_min, 2 * (x_min - px) - 1, 2 * (y_min - py) - 1)
        QUALIFY row_number() OVER (PARTITION BY scene_id, px, py ORDER BY hit_z DESC, box_id) = 1""",
)
