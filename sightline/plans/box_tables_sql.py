"""DuckDB reference queries for the table ingestion and maintenance jobs."""

from sightline.plans.common_sql import BOX_FIELDS, format_each, build_query

_NEXT_ID_EXPR = "(SELECT coalesce(max(id), 0) FROM boxes) + row_number() OVER (ORDER BY upload_id, row_no)"
_EXISTING_BOXES_QUERY = f"SELECT box_id AS id, scene_id, {BOX_FIELDS}, NULL::BIGINT AS upload_id, NULL::BIGINT AS row_no FROM tidy_boxes"

LOAD_BOXES = build_query(
    f"""SELECT upload_id, row_no, c.scene_id, {format_each("a.{0}", BOX_FIELDS)}, bad_column IS NULL AS accepted, bad_column
    FROM checked_uploads c LEFT JOIN accepted_uploads a USING (upload_id, row_no)"""
)

LOAD_VIEWERS = build_query(
    """SELECT viewer_id AS id, scene_id, x, y, z, x + y + z IS NOT NULL AS has_point,
        CASE WHEN has_point THEN 4326 END AS srid,
        CASE WHEN has_point THEN min(viewer_id) OVER (PARTITION BY scene_id, x, y, z) END AS same_as
    FROM tidy_viewers"""
)

ASSIGN_IDS = build_query(
    f"""SELECT row_number() OVER (ORDER BY upload_id, row_no) AS id, scene_id, {BOX_FIELDS}, upload_id, row_no
        FROM accepted_uploads"""
)

SAVE_TABLE = build_query(f"SELECT box_id AS id, scene_id, {BOX_FIELDS} FROM tidy_boxes")

APPEND_BOXES = build_query(
    f"{_EXISTING_BOXES_QUERY} UNION ALL SELECT {_NEXT_ID_EXPR}, scene_id, {BOX_FIELDS}, upload_id, row_no FROM accepted_uploads"
)

REPLACE_SCENE_BOXES = build_query(
    f"""{_EXISTING_BOXES_QUERY} ANTI JOIN latest USING (scene_id)
    UNION ALL SELECT {_NEXT_ID_EXPR}, scene_id, {BOX_FIELDS}, upload_id, row_no FROM accepted_uploads
        JOIN latest USING (scene_id, upload_id)""",
    latest="""SELECT scene_id, upload_id FROM accepted_uploads
        QUALIFY row_number() OVER (PARTITION BY scene_id ORDER BY uploaded_at DESC, upload_id DESC) = 1""",
)

MERGE_BOX_EDITS = build_query(
    f"SELECT box_id AS id, scene_id, {BOX_FIELDS}, last_edit_id FROM merged_boxes"
)

KEY_VIOLATIONS = """SELECT id, count(*) AS n, bool_or(is_stored) AS "stored" FROM (
        SELECT id, true AS is_stored FROM boxes
        UNION ALL SELECT box_id, false FROM (SELECT DISTINCT edit_id, box_id FROM box_edits WHERE op = 'insert'))
    GROUP BY id HAVING n > 1 OR id IS NULL"""

FIRST_BOX = build_query(
    f"SELECT scene_id, box_id AS id, {BOX_FIELDS} FROM tidy_boxes QUALIFY box_id = min(box_id) OVER (PARTITION BY scene_id)"
)

ENUMERATE_BOXES = """SELECT scene_id, id AS box_id, row_number() OVER (PARTITION BY scene_id ORDER BY id) AS box_rank,
    CASE WHEN box_rank <= 2 THEN 0 ELSE box_rank - 2 END AS log2_copies FROM boxes"""
