"""DuckDB SQL reference queries for the rendering tables."""

from sightline.plans.common_sql import (
    CORNER_FIELDS,
    MATERIAL_EXPR,
    format_each,
    build_query,
)

_MESH_FIELDS = f"'Box_' || box_id || '_' || face AS object_name, {CORNER_FIELDS}"
_MARKER_FIELDS = f"'Viewer', viewer_x, viewer_y, viewer_z, {'NULL, ' * 9} 0.1::DOUBLE, 'ViewerMaterial'"

FACE_MESHES = build_query(
    f"SELECT file_id, line_no, {_MESH_FIELDS}, {MATERIAL_EXPR} AS material FROM report_rows"
)

VIEWER_MARKERS = build_query(
    """SELECT file_id, min(line_no) AS first_line_no, 'Viewer' AS object_name, viewer_x AS x, viewer_y AS y,
        viewer_z AS z,
        0.1::DOUBLE AS radius, 'ViewerMaterial' AS material, count(*) AS line_count
    FROM report_rows WHERE viewer_x + viewer_y + viewer_z IS NOT NULL GROUP BY ALL"""
)

SCENE_MATERIALS = build_query(
    f"""SELECT file_id, material, r::DOUBLE AS r, g::DOUBLE AS g, b::DOUBLE AS b, a::DOUBLE AS a, count(*) AS objects
    FROM (SELECT file_id, {MATERIAL_EXPR} AS material FROM report_rows UNION ALL SELECT DISTINCT file_id, 'ViewerMaterial'
        FROM report_rows)
    JOIN (VALUES ('VisibleMaterial', 0, 1, 0, 1), ('NotVisibleMaterial', 1, 0, 0, 1), ('ViewerMaterial', 0, 0, 1, 1))
        t(material, r, g, b, a) USING (material) GROUP BY ALL"""
)

IMPORT_REPORT_SCENE = build_query(
    f"""SELECT file_id, line_no, 'mesh' AS object_type, {_MESH_FIELDS}, NULL::DOUBLE AS radius, {MATERIAL_EXPR} AS material
        FROM report_rows
    UNION ALL SELECT file_id, line_no, 'marker', {_MARKER_FIELDS} FROM report_rows
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id)"""
)

BOXES_TO_SCENE = build_query(
    f"""SELECT scene_id, {_MESH_FIELDS}, NULL::DOUBLE AS radius, {MATERIAL_EXPR} AS material FROM fixed_verdicts
    UNION ALL SELECT DISTINCT scene_id, {_MARKER_FIELDS} FROM fixed_faces"""
)

WELDED_MESH = build_query(
    f"""SELECT scene_id, box_id, face, {format_each("max(vertex_no) FILTER (corner_no = {0}) AS v{0}", "1, 2, 3, 4")},
        {MATERIAL_EXPR} AS material
    FROM (SELECT *, dense_rank() OVER (PARTITION BY scene_id ORDER BY px, py, pz) - 1 AS vertex_no FROM face_corners)
    GROUP BY ALL""",
    face_corners=f"""SELECT scene_id, box_id, face, visible, unnest([1, 2, 3, 4]) AS corner_no,
        {format_each("unnest([{0}1, {0}2, {0}3, {0}4]) AS p{0}", "x, y, z")} FROM fixed_verdicts WHERE cx IS NOT NULL""",
)
