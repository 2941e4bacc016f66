"""DuckDB SQL reference queries for the occlusion explanation jobs, comparing all pairs of faces."""

from sightline.plans.common_sql import build_query

_NEAREST_BLOCKER_QUERY = """SELECT viewer_id, box_id, face, blocker_box_id, blocker_face, sqrt(d2) AS blocker_distance
    FROM hiding_pairs
    QUALIFY row_number() OVER (PARTITION BY viewer_id, box_id, face ORDER BY d2, slope DESC, blocker_box_id,
        blocker_face) = 1"""

NEAREST_BLOCKER = build_query(_NEAREST_BLOCKER_QUERY)

BLOCKER_CHAINS = build_query(
    "SELECT * FROM walks QUALIFY hops = max(hops) OVER (PARTITION BY viewer_id, box_id, face)",
    nearest_pairs=_NEAREST_BLOCKER_QUERY,
    walks="""SELECT viewer_id, box_id, face, blocker_box_id AS front_box_id, blocker_face AS front_face, 1 AS hops
        FROM nearest_pairs
        UNION ALL SELECT w.viewer_id, w.box_id, w.face, n.blocker_box_id, n.blocker_face, hops + 1
        FROM walks w JOIN nearest_pairs n
        ON n.viewer_id = w.viewer_id AND n.box_id = w.front_box_id AND n.face = w.front_face""",
)

TOP_OCCLUDERS = build_query(
    """SELECT scene_id, row_number() OVER (PARTITION BY scene_id ORDER BY hidden_faces DESC,
        box_id)::INTEGER AS box_rank,
        box_id, hidden_faces, viewer_count
    FROM totals QUALIFY box_rank <= 10""",
    totals="""SELECT scene_id, blocker_box_id AS box_id,
        count(DISTINCT (viewer_id, p.box_id, face)) AS hidden_faces, count(DISTINCT viewer_id) AS viewer_count
        FROM hiding_pairs p WHERE blocker_box_id <> p.box_id GROUP BY scene_id, blocker_box_id""",
)

REMOVAL_GAIN = build_query(
    """SELECT viewer_id, culprit AS box_id, count(*) AS revealed_faces, sum(area) AS revealed_area FROM sole
        GROUP BY ALL""",
    sole="""SELECT viewer_id, area, min(blocker_box_id) AS culprit FROM hiding_pairs
        GROUP BY viewer_id, box_id, face, area HAVING count(DISTINCT blocker_box_id) = 1 AND culprit <> box_id""",
)

# A face's layer is the length of the longest occlusion chain that ends at that face.
OCCLUSION_LAYERS = build_query(
    "SELECT viewer_id, box_id, face, nullif(max(depth), 5) AS layer_no FROM depths GROUP BY ALL",
    depths="""SELECT viewer_id, box_id, face, 1 AS depth FROM viewed_faces WHERE d2 IS NOT NULL
        UNION SELECT p.viewer_id, p.box_id, p.face, depth + 1 FROM depths d JOIN hiding_pairs p
        ON p.viewer_id = d.viewer_id AND p.blocker_box_id = d.box_id AND p.blocker_face = d.face WHERE depth < 5""",
)
