"""DuckDB SQL reference queries that test each sight check against every face in its scene."""

from sightline.plans.common_sql import (
    INTERSECTS_FOOTPRINT,
    select_occlusion_flags,
    build_query,
)

SIGHT_LINES = build_query("""SELECT check_id, CASE
        WHEN NOT EXISTS (SELECT 1 FROM boxes WHERE id = c.box_id) THEN 'no_box'
        WHEN NOT EXISTS (SELECT 1 FROM corner_codes k WHERE k.face = c.face) THEN 'no_face'
        WHEN c.x + c.y + c.z IS NULL THEN 'no_eye'
        WHEN cx IS NULL THEN 'no_centre' ELSE 'usable' END AS status,
        scene_id, u.x AS from_x, u.y AS from_y, u.z AS from_z, cx AS to_x, cy AS to_y, cz AS to_z,
        distance_2d AS length_2d, CASE WHEN cx IS NOT NULL THEN 4326 END AS srid
    FROM tidy_checks c LEFT JOIN usable_checks u USING (check_id)""")

SIGHT_LINE_CROSSINGS = build_query(
    f"""SELECT check_id, g.box_id AS hit_box_id, g.face AS hit_face
    FROM usable_checks f JOIN all_faces g ON g.scene_id = f.scene_id AND g.cx IS NOT NULL AND {INTERSECTS_FOOTPRINT}"""
)

ANSWER_SIGHT_CHECKS = build_query(
    f"""SELECT check_id, box_id, face, horizon_hidden, los_hidden, visible, visible = seen AS agrees
    FROM ({select_occlusion_flags("usable_checks", "faces_around_checks", "check_id")})"""
)

LOWEST_CLEAR_HEIGHT = build_query(f"""SELECT f.check_id, f.box_id, f.face,
        CASE WHEN NOT bool_or(g.d2 = f.d2 AND f.d2 > 0 AND g.cz > f.cz) THEN greatest(f.z, max(CASE
            WHEN g.d2 < f.d2 THEN (g.cz * f.distance_2d - f.cz * g.distance_2d) / (f.distance_2d - g.distance_2d)
            WHEN g.cz > f.cz THEN g.cz END)) END AS clear_z
    FROM usable_checks f JOIN faces_around_checks g ON g.check_id = f.check_id AND g.d2 <= f.d2 AND {INTERSECTS_FOOTPRINT}
    GROUP BY f.check_id, f.box_id, f.face, f.z""")
