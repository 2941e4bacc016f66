"""Brute-force DuckDB SQL reference queries for scene structure."""

from sightline.plans.common_sql import format_each, build_query

SCENE_AUDIT = build_query(
    f"""SELECT i.scene_id, s.scene_id IS NOT NULL AS listed, scene_name, count(box_id) AS box_count,
        {format_each("count(*) FILTER (class = '{0}') AS {0}", "incomplete, inverted, flat, solid")},
        (SELECT count(*) FROM viewers v WHERE v.scene_id = i.scene_id) AS viewer_count,
        (SELECT count(*) FROM tidy_viewers v WHERE v.scene_id = i.scene_id AND x + y + z IS NULL) AS bad_viewers,
        {format_each("min({0}_min) FILTER (class = 'solid') AS {0}_min", "x, y, z")},
        {format_each("max({0}_max) FILTER (class = 'solid') AS {0}_max", "x, y, z")}
    FROM scene_ids i LEFT JOIN scenes s ON s.scene_id = i.scene_id LEFT JOIN classed b ON b.scene_id = i.scene_id
    GROUP BY i.scene_id, s.scene_id, scene_name""",
    scene_ids="SELECT scene_id FROM scenes UNION SELECT scene_id FROM boxes UNION SELECT scene_id FROM viewers",
    classed="""SELECT *, CASE WHEN x_min + y_min + z_min + x_max + y_max + z_max IS NULL THEN 'incomplete'
        ELSE ['inverted', 'flat', 'solid'][2 + sign(least(x_max - x_min, y_max - y_min, z_max - z_min))] END AS class
        FROM tidy_boxes""",
)

_OVERLAP_LENGTH = "(least(a.{0}_max, b.{0}_max) - greatest(a.{0}_min, b.{0}_min))"
_A_CONTAINS_B = format_each(
    "a.{0}_min <= b.{0}_min AND a.{0}_max >= b.{0}_max", "x, y, z", " AND "
)
_B_CONTAINS_A = format_each(
    "a.{0}_min >= b.{0}_min AND a.{0}_max <= b.{0}_max", "x, y, z", " AND "
)

BOX_OVERLAPS = build_query(
    f"""SELECT scene_id, a.box_id AS box_a, b.box_id AS box_b, {format_each(_OVERLAP_LENGTH, "x, y, z", " * ")} AS volume,
        CASE WHEN {_A_CONTAINS_B} AND {_B_CONTAINS_A} THEN 'equal' WHEN {_A_CONTAINS_B} THEN 'a_contains_b'
        WHEN {_B_CONTAINS_A} THEN 'b_contains_a' ELSE 'partial' END AS relation
    FROM solid_boxes a JOIN solid_boxes b USING (scene_id)
    WHERE a.box_id < b.box_id AND {format_each(_OVERLAP_LENGTH + " > 0", "x, y, z", " AND ")}"""
)

BURIED_FACES = build_query(
    f"""SELECT scene_id, f.box_id, face, min(b.box_id) AS cover_box_id
    FROM (FROM all_faces SEMI JOIN solid_boxes USING (box_id)) f JOIN solid_boxes b USING (scene_id)
    WHERE {format_each("{0}1 >= {0}_min AND {0}3 <= {0}_max", "x, y, z", " AND ")}
        AND CASE face WHEN 'left' THEN x_min < x1 WHEN 'right' THEN x_max > x1 WHEN 'back' THEN y_min < y1
        WHEN 'front' THEN y_max > y1 WHEN 'bottom' THEN z_min < z1 ELSE z_max > z1 END
    GROUP BY ALL"""
)

TOUCHING_BOX_GROUPS = build_query(
    """SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM (SELECT scene_id, box_id, min(origin) AS group_id FROM reached GROUP BY ALL)""",
    links=f"""SELECT a.box_id AS here, b.box_id AS there FROM solid_boxes a JOIN solid_boxes b USING (scene_id)
        WHERE {format_each(_OVERLAP_LENGTH + " >= 0", "x, y, z", " AND ")}""",
    reached="""SELECT scene_id, box_id, box_id AS origin FROM solid_boxes
        UNION SELECT scene_id, there, origin FROM reached JOIN links ON here = box_id WHERE origin < there""",
)

HEIGHT_GRID = build_query(
    """SELECT scene_id, cell_x, cell_y, count(*) AS box_count, min(z_min) AS z_low, max(z_max) AS z_high,
        first(box_id ORDER BY z_max DESC, box_id) AS top_box_id
    FROM near_cells WHERE 4 * cell_x < x_max AND 4 * cell_y < y_max GROUP BY ALL""",
    near_cells="""SELECT *, unnest(generate_series(floor(y_min / 4)::BIGINT, floor(y_max / 4)::BIGINT)) AS cell_y
        FROM (SELECT *, unnest(generate_series(floor(x_min / 4)::BIGINT, floor(x_max / 4)::BIGINT)) AS cell_x
        FROM solid_boxes)""",
)
