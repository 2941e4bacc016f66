"""DuckDB SQL reference queries for parsing, normalising, validating and diffing exported reports."""

from sightline.plans.common_sql import (
    BOX_FIELDS,
    CORNER_FIELDS,
    REPORT_FIELDS,
    format_each,
    select_box_faces,
    select_occlusion_flags,
    measured,
    select_quad_geometry,
    build_query,
)

_DISTINCT_FACES_QUERY = f"SELECT file_id, {REPORT_FIELDS}, min(line_no) AS line_no, count(*) AS line_count FROM report_rows GROUP BY ALL"

READ_REPORT_CSV = build_query("SELECT * FROM report_rows")

DISTINCT_FACES = build_query(_DISTINCT_FACES_QUERY)

WRITE_REPORT_CSV = build_query(
    f"""SELECT file_id, row_number() OVER (PARTITION BY file_id
        ORDER BY box_id, face, viewer_x NULLS LAST, viewer_y NULLS LAST, viewer_z NULLS LAST, line_no) AS row_no,
        {REPORT_FIELDS}
    FROM ({_DISTINCT_FACES_QUERY})"""
)

REPORT_TO_BOXES = build_query(
    f"""SELECT file_id, box_id, {BOX_FIELDS}, faces, faces = 6 AND matches AS consistent
    FROM recovered JOIN (
        SELECT file_id, r.box_id, count(DISTINCT f.face)::INTEGER AS faces,
            bool_and(coalesce({format_each("r.{0} = f.{0}", CORNER_FIELDS, " AND ")}, false)) AS matches
        FROM report_rows r LEFT JOIN ({select_box_faces("recovered")}) f
        ON f.scene_id = file_id AND f.box_id = r.box_id AND f.face = r.face
        GROUP BY ALL) USING (file_id, box_id)""",
    recovered=f"""SELECT file_id, file_id AS scene_id, box_id,
        {format_each("min(list_min([{0}1, {0}2, {0}3, {0}4])) AS {0}_min", "x, y, z")},
        {format_each("max(list_max([{0}1, {0}2, {0}3, {0}4])) AS {0}_max", "x, y, z")}
        FROM report_rows GROUP BY file_id, box_id""",
)

REPORT_AUDIT = build_query(
    f"""SELECT file_id, line_no, box_id, face, stored_visible, visible AS visible_both, NOT los_hidden AS visible_los,
        stored_visible <> visible_both AND stored_visible <> visible_los AS unsupported
    FROM ({select_occlusion_flags("measured_lines", "measured_lines", "file_id, x, y, z")})""",
    line_quads=f"""SELECT file_id, line_no, box_id, face, {CORNER_FIELDS}, viewer_x AS x, viewer_y AS y, viewer_z AS z,
        visible AS stored_visible FROM report_rows""",
    measured_lines=measured(f"({select_quad_geometry('line_quads')})"),
)

REPORT_DIFF = build_query(
    """SELECT model_id, file_id, previous_file_id, box_id, face, CASE WHEN o.visible IS NULL THEN 'added'
        WHEN n.visible IS NULL THEN 'removed' WHEN n.visible THEN 'revealed' ELSE 'hidden' END AS change_type
    FROM (SELECT * FROM compared JOIN file_faces USING (file_id)) n
    FULL JOIN (SELECT c.*, box_id, face, visible FROM compared c JOIN file_faces f ON f.file_id = previous_file_id) o
    USING (model_id, file_id, previous_file_id, box_id, face) WHERE n.visible IS DISTINCT FROM o.visible""",
    file_faces="SELECT file_id, box_id, face, bool_or(visible) AS visible FROM report_rows GROUP BY ALL",
    compared="""SELECT model_id, file_id,
        lag(file_id) OVER (PARTITION BY model_id ORDER BY exported_at, file_id) AS previous_file_id
        FROM report_files SEMI JOIN file_faces USING (file_id) WHERE exported_at IS NOT NULL
        QUALIFY previous_file_id IS NOT NULL""",
)
