"""DuckDB SQL reference queries that ray cast 3D sight lines against every solid box in their scene."""

from sightline.plans.common_sql import (
    IS_FRONT_FACING,
    segment_enters_box,
    cell_crossing_interval,
    build_query,
)

_RAY_VISIBILITY_QUERY = f"""SELECT *, facing AND NOT blocked AS visible FROM (
    SELECT viewer_id, box_id, face, {IS_FRONT_FACING} AS facing,
        EXISTS (SELECT 1 FROM solid_boxes b WHERE b.scene_id = f.scene_id AND {segment_enters_box("f.{}", "f.c{}")}) AS blocked
    FROM viewed_faces f SEMI JOIN solid_boxes USING (box_id) WHERE d2 IS NOT NULL)"""

RAY_VISIBILITY = build_query(_RAY_VISIBILITY_QUERY)

RULE_ACCURACY = build_query(
    """SELECT coalesce(kind, 'ALL') AS kind, rule_set, count(*) AS cases,
        count(*) FILTER (said AND truth) AS true_visible, count(*) FILTER (NOT said AND NOT truth) AS true_hidden,
        count(*) FILTER (said AND NOT truth) AS false_visible, count(*) FILTER (truth AND NOT said) AS false_hidden,
        avg((said = truth)::INT) AS accuracy, avg(truth::INT) FILTER (said) AS visible_precision,
        avg(said::INT) FILTER (truth) AS visible_recall
    FROM compared GROUP BY rule_set, ROLLUP (compared.kind)""",
    traced=_RAY_VISIBILITY_QUERY,
    compared="""SELECT coalesce(nullif(lower(trim(s.kind, ' ')), ''), 'unknown') AS kind, t.visible AS truth,
        unnest(['los', 'both']) AS rule_set, unnest([NOT v.los_hidden, v.visible]) AS said
        FROM traced t JOIN viewer_verdicts v USING (viewer_id, box_id, face) LEFT JOIN scenes s USING (scene_id)""",
)

_VIEWER_PAIRS_QUERY = f"""SELECT p.scene_id, p.viewer_id AS viewer_a, q.viewer_id AS viewer_b,
        sqrt(pow(q.x - p.x, 2) + pow(q.y - p.y, 2) + pow(q.z - p.z, 2)) AS distance_3d,
        (SELECT count(*) FROM solid_boxes b WHERE b.scene_id = p.scene_id AND {segment_enters_box("p.{}", "q.{}")}) AS blockers
    FROM located_viewers p JOIN located_viewers q ON p.scene_id = q.scene_id AND p.viewer_id <> q.viewer_id"""

VIEWER_INTERVISIBILITY = build_query(
    f"SELECT *, blockers = 0 AS in_sight FROM ({_VIEWER_PAIRS_QUERY}) WHERE viewer_a < viewer_b"
)

VIEWER_RELAY_HOPS = build_query(
    """SELECT * FROM routes QUALIFY row_number() OVER (PARTITION BY viewer_id ORDER BY network_id, hops,
        next_viewer_id) = 1""",
    links=f"""SELECT *, count(DISTINCT viewer_a) OVER (PARTITION BY scene_id) AS longest FROM ({_VIEWER_PAIRS_QUERY})
        WHERE blockers = 0""",
    routes="""SELECT scene_id, viewer_id, viewer_id AS network_id, 0 AS hops, NULL::BIGINT AS next_viewer_id
        FROM located_viewers
        UNION SELECT r.scene_id, viewer_b, network_id, hops + 1, viewer_a
        FROM routes r JOIN links ON viewer_a = viewer_id WHERE hops < longest""",
)

GROUND_VIEWSHED = build_query(
    f"""SELECT scene_id, cell_x, cell_y, spot_z, count(*) AS in_range, count(*) FILTER (NOT blocked) AS seen_by FROM (
        SELECT *, EXISTS (SELECT 1 FROM solid_boxes b
        WHERE b.scene_id = s.scene_id AND {segment_enters_box("s.{}", "s.spot_{}")}) AS blocked
        FROM spots s) GROUP BY ALL""",
    cells="""SELECT v.*, floor(x / 4)::BIGINT + i AS cell_x, floor(y / 4)::BIGINT + j AS cell_y,
        4 * cell_x + 2 AS spot_x, 4 * cell_y + 2 AS spot_y
        FROM located_viewers v, range(-9, 10) a(i), range(-9, 10) b(j)""",
    spots="""SELECT *, 1 + coalesce((SELECT max(z_max) FROM solid_boxes b WHERE b.scene_id = c.scene_id
        AND spot_x BETWEEN x_min AND x_max AND spot_y BETWEEN y_min AND y_max), 0) AS spot_z
        FROM cells c WHERE pow(spot_x - x, 2) + pow(spot_y - y, 2) <= 1024""",
)

_Y_AT_CELL_EDGE = "y + (cy - y) * CASE WHEN cx = x THEN {0} ELSE least(greatest((4 * (cell_x + {0}) - x) / (cx - x), 0), 1) END"

BUILDING_HEIGHT_LIMITS = build_query(
    """SELECT scene_id, cell_x, cell_y, min(z + least((cz - z) * entering, (cz - z) * leaving)) AS z_limit,
        count(DISTINCT viewer_id) AS viewer_count
    FROM (SELECT *, {} AS entering, {} AS leaving FROM cells_near) WHERE entering < leaving GROUP BY ALL""".format(
        *cell_crossing_interval()
    ),
    traced=_RAY_VISIBILITY_QUERY,
    strips=f"""SELECT *, {_Y_AT_CELL_EDGE.format(0)} AS west_y, {_Y_AT_CELL_EDGE.format(1)} AS east_y FROM (
        SELECT scene_id, viewer_id, x, y, z, cx, cy, cz,
            unnest(range(floor(least(x, cx) / 4)::BIGINT, floor(greatest(x, cx) / 4)::BIGINT + 1)) AS cell_x
        FROM traced JOIN viewed_faces USING (viewer_id, box_id, face) WHERE visible)""",
    cells_near="""SELECT *, unnest(range(floor(least(west_y, east_y) / 4)::BIGINT - 1,
        floor(greatest(west_y, east_y) / 4)::BIGINT + 2)) AS cell_y FROM strips""",
)
