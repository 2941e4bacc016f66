"""Brute-force DuckDB SQL reference queries for the viewer coverage jobs."""

from sightline.plans.common_sql import build_query

VIEWER_SUMMARY = build_query(
    """SELECT *, row_number() OVER (PARTITION BY scene_id ORDER BY seen_faces DESC, viewer_id)::INTEGER AS viewer_rank
        FROM (
        SELECT viewer_id, v.scene_id, 6 * (SELECT count(*) FROM boxes b WHERE b.scene_id = v.scene_id) AS faces,
            count(face) AS seen_faces, count(DISTINCT box_id) AS seen_boxes,
            coalesce(sum(area), 0) AS seen_area, max(distance_2d) AS farthest
        FROM tidy_viewers v LEFT JOIN faces_in_sight USING (viewer_id) GROUP BY viewer_id, v.scene_id)"""
)

CUMULATIVE_VIEWSHED = build_query(
    """SELECT f.scene_id, box_id, face, (SELECT count(*) FROM viewers v WHERE v.scene_id = f.scene_id) AS viewer_count,
        count(viewer_id) AS seen_by, first(viewer_id ORDER BY d2, viewer_id) AS nearest_viewer_id
    FROM all_faces f LEFT JOIN faces_in_sight USING (box_id, face) GROUP BY f.scene_id, box_id, face"""
)

UNSEEN_BOXES = build_query("""SELECT scene_id, box_id, CASE
        WHEN scene_id NOT IN (SELECT scene_id FROM located_viewers) THEN 'no_viewer'
        WHEN box_id NOT IN (SELECT box_id FROM all_faces WHERE cx IS NOT NULL) THEN 'no_geometry'
        ELSE 'obstructed' END AS reason
    FROM tidy_boxes ANTI JOIN faces_in_sight USING (box_id)""")

VIEWER_OVERLAP = build_query(
    """SELECT a.scene_id, a.viewer_id AS viewer_a, b.viewer_id AS viewer_b, a.total AS faces_a, b.total AS faces_b,
        count(*) AS shared_faces, count(*) / (a.total + b.total - count(*)) AS jaccard
    FROM counted a JOIN counted b ON a.box_id = b.box_id AND a.face = b.face AND a.viewer_id < b.viewer_id
    GROUP BY 1, 2, 3, 4, 5""",
    counted="""SELECT scene_id, viewer_id, box_id, face, count(*) OVER (PARTITION BY viewer_id) AS total
        FROM faces_in_sight""",
)

NEAREST_VISIBLE_FACES = build_query(
    """SELECT viewer_id, row_number() OVER (PARTITION BY viewer_id ORDER BY d2, box_id, face)::INTEGER AS face_rank,
        box_id, face, distance_2d, angle
    FROM faces_in_sight QUALIFY face_rank <= 10"""
)

GREEDY_VIEWER_COVER = build_query(
    "SELECT scene_id, pick_no, viewer_id, new_faces, len(covered) AS covered_faces FROM picks WHERE pick_no > 0",
    face_sets="SELECT scene_id, viewer_id, list(box_id || face) AS faces FROM faces_in_sight GROUP BY ALL",
    picks="""SELECT DISTINCT scene_id, 0 AS pick_no, NULL::BIGINT AS viewer_id, 0::BIGINT AS new_faces,
        []::VARCHAR[] AS covered
        FROM face_sets
        UNION ALL (SELECT s.scene_id, pick_no + 1, s.viewer_id,
        len(list_distinct(covered || faces)) - len(covered) AS gain,
            list_distinct(covered || faces)
        FROM picks p JOIN face_sets s ON s.scene_id = p.scene_id WHERE gain > 0
        QUALIFY row_number() OVER (PARTITION BY s.scene_id ORDER BY gain DESC, s.viewer_id) = 1)""",
)
