"""DuckDB SQL reference queries for face geometry and metrics."""

from sightline.plans.common_sql import CORNER_FIELDS, build_query

BOX_FACES = build_query(
    f"SELECT scene_id, box_id, face, {CORNER_FIELDS} FROM all_faces"
)

FACE_CENTROIDS = build_query("SELECT scene_id, box_id, face, cx, cy, cz FROM all_faces")

FACE_FOOTPRINTS = build_query("""SELECT scene_id, box_id, face, x_lo, x_hi, y_lo, y_hi,
        CASE WHEN x_lo < x_hi AND y_lo < y_hi THEN 'rectangle' WHEN x_lo < x_hi OR y_lo < y_hi THEN 'segment'
        ELSE 'point' END AS shape, 4326 AS srid
    FROM all_faces WHERE cx IS NOT NULL""")

WITH_VIEWER = build_query(
    "SELECT scene_id, box_id, face, viewer_x, viewer_y, viewer_z, distance_2d, angle FROM fixed_faces"
)

PAIR_WITH_VIEWERS = build_query(
    "SELECT scene_id, viewer_id, box_id, face, viewer_x, viewer_y, viewer_z FROM viewed_faces"
)

FACE_DISTANCES = build_query(
    "SELECT viewer_id, box_id, face, distance_2d FROM viewed_faces"
)

FACE_ANGLES = build_query("SELECT viewer_id, box_id, face, angle FROM viewed_faces")

FACE_MEASURES = build_query(
    "SELECT viewer_id, box_id, face, cx, cy, cz, distance_2d, angle FROM viewed_faces"
)
