"""Shared SQL fragments for the jobs' brute-force DuckDB reference queries.

They share no formulas with the operators: faces come from a corner lookup table, every face is compared
with every other in its scene, and sight lines are clipped by division rather than by sign tests.
"""

import re

CORNER_FIELDS = "x1, y1, z1, x2, y2, z2, x3, y3, z3, x4, y4, z4"
BOX_FIELDS = "x_min, y_min, z_min, x_max, y_max, z_max"
REPORT_FIELDS = f"box_id, face, {CORNER_FIELDS}, viewer_x, viewer_y, viewer_z, visible"
MATERIAL_EXPR = "CASE WHEN visible THEN 'VisibleMaterial' ELSE 'NotVisibleMaterial' END"


def format_each(template: str, names: str, separator: str = ", ") -> str:
    """Format ``template`` with each of the comma-separated ``names`` and join the results."""
    return separator.join(template.format(name) for name in names.split(", "))


FINITE_OR_NULL = "CASE WHEN isfinite({0}) THEN {0} END AS {0}"
IS_NUMBER = (
    "({0} IS NULL OR regexp_full_match({0}, ' *') OR regexp_full_match({0},"
    " ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')"
    " AND coalesce(isfinite(TRY_CAST({0} AS DOUBLE)), false))"
)


def _slab_interval(
    start: str, delta: str, low: str, high: str, comparison_op: str
) -> tuple[str, str]:
    """Return the fractions of a segment's length at which it enters and exits the slab between two planes."""
    crossings = f"({low} - {start}) / ({delta}), ({high} - {start}) / ({delta})"
    parallel_entry = f"CASE WHEN {low} {comparison_op} {start} AND {start} {comparison_op} {high} THEN -1 ELSE 2 END"
    return (
        f"CASE WHEN {delta} = 0 THEN {parallel_entry} ELSE least({crossings}) END",
        f"CASE WHEN {delta} = 0 THEN 2 ELSE greatest({crossings}) END",
    )


def _intersects_slabs(slabs: list[tuple[str, str]], comparison_op: str) -> str:
    entries, exits = zip(*slabs)
    return f"greatest(0, {', '.join(entries)}) {comparison_op} least(1, {', '.join(exits)})"


def segment_enters_box(start: str, end: str) -> str:
    """Build a predicate for a segment intersecting the interior of box ``b``. Endpoints are templates such as ``f.c{}``."""
    endpoints = [(axis, start.format(axis), end.format(axis)) for axis in "xyz"]
    return _intersects_slabs(
        [
            _slab_interval(p, f"{q} - {p}", f"b.{a}_min", f"b.{a}_max", "<")
            for a, p, q in endpoints
        ],
        "<",
    )


def cell_crossing_interval() -> tuple[str, str]:
    """Return the fractions of its length at which a face's sight line enters and exits grid cell ``cell_x, cell_y``."""
    entries, exits = zip(
        *(
            _slab_interval(
                a, f"c{a} - {a}", f"4 * cell_{a}", f"4 * (cell_{a} + 1)", "<"
            )
            for a in "xy"
        )
    )
    return f"greatest(0, {', '.join(entries)})", f"least(1, {', '.join(exits)})"


INTERSECTS_FOOTPRINT = _intersects_slabs(
    [
        _slab_interval(f"f.{a}", f"f.c{a} - f.{a}", f"g.{a}_lo", f"g.{a}_hi", "<=")
        for a in "xy"
    ],
    "<=",
)
HIDES_BY_LOS = f"g.slope > f.slope AND g.d2 <= f.d2 AND {INTERSECTS_FOOTPRINT}"
HIDES_BY_HORIZON = "g.box_id <> f.box_id AND g.slope > f.slope AND g.d2 < f.d2"
IS_FRONT_FACING = (
    "CASE face WHEN 'left' THEN x < x1 WHEN 'right' THEN x > x1 WHEN 'back' THEN y < y1"
    " WHEN 'front' THEN y > y1 WHEN 'bottom' THEN z < z1 ELSE z > z1 END"
)


def select_box_faces(boxes: str) -> str:
    """Select the six faces of each box, with the columns added by ``select_quad_geometry``."""
    corner_exprs = ", ".join(
        f"CASE code[{4 * corner_index + axis_index + 1}] WHEN '0' THEN {axis}_min ELSE {axis}_max END AS {axis}{corner_index + 1}"
        for corner_index in range(4)
        for axis_index, axis in enumerate("xyz")
    )
    return select_quad_geometry(
        f"(SELECT scene_id, box_id, face, {corner_exprs} FROM {boxes}, corner_codes)"
    )


def select_quad_geometry(quads: str) -> str:
    """Select quads with their centre, footprint bounds and area."""
    has_all_corners = CORNER_FIELDS.replace(",", " +") + " IS NOT NULL"
    return f"""SELECT *,
        {format_each(f"CASE WHEN {has_all_corners} THEN ({{0}}1 + {{0}}2 + {{0}}3 + {{0}}4) / 4 END AS c{{0}}", "x, y, z")},
        {format_each("least({0}1, {0}2, {0}3, {0}4) AS {0}_lo, greatest({0}1, {0}2, {0}3, {0}4) AS {0}_hi", "x, y")},
        abs(x2 - x1 + y2 - y1 + z2 - z1) * abs(x4 - x1 + y4 - y1 + z4 - z1) AS area
        FROM {quads}"""


def measured(faces_with_viewers: str) -> str:
    """Select faces with the squared distance ``d2``, ``distance_2d``, ``angle`` and signed squared ``slope``."""
    return f"""SELECT *,
        CASE WHEN z IS NOT NULL THEN (cx - x) * (cx - x) + (cy - y) * (cy - y) END AS d2,
        sqrt(d2) AS distance_2d,
        atan2(cz - z, distance_2d) AS angle,
        CASE WHEN d2 > 0 THEN sign(cz - z) * (cz - z) * (cz - z) / d2
            WHEN d2 = 0 THEN sign(cz - z) * 1e300 END AS slope,
        x AS viewer_x, y AS viewer_y, z AS viewer_z
        FROM {faces_with_viewers}"""


def select_occlusion_flags(targets: str, blockers: str, view_key: str) -> str:
    """Select measured faces with a flag for each occlusion rule, tested against the ``blockers`` in the same view."""
    same_view = format_each("g.{0} = f.{0}", view_key, " AND ")
    return f"""SELECT *, NOT (horizon_hidden OR los_hidden) AS visible FROM (SELECT *,
        EXISTS (SELECT 1 FROM {blockers} g WHERE {same_view} AND {HIDES_BY_HORIZON}) AS horizon_hidden,
        EXISTS (SELECT 1 FROM {blockers} g WHERE {same_view} AND {HIDES_BY_LOS}) AS los_hidden
        FROM {targets} f)"""


_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_NUMERIC_FIELDS = f"{CORNER_FIELDS}, viewer_x, viewer_y, viewer_z"

# CTEs available to every query, in dependency order.
_SHARED_CTES = {
    "corner_codes": """SELECT * FROM (VALUES
        ('front', '010 110 111 011'), ('back', '000 100 101 001'), ('left', '000 010 011 001'),
        ('right', '100 110 111 101'), ('top', '001 101 111 011'), ('bottom', '000 100 110 010')) t(face, code)""",
    "tidy_boxes": f"SELECT id AS box_id, scene_id, {format_each(FINITE_OR_NULL, BOX_FIELDS)} FROM boxes",
    "solid_boxes": "SELECT * FROM tidy_boxes WHERE x_min < x_max AND y_min < y_max AND z_min < z_max",
    "tidy_viewers": f"SELECT id AS viewer_id, scene_id, {format_each(FINITE_OR_NULL, 'x, y, z')} FROM viewers",
    "located_viewers": "SELECT * FROM tidy_viewers WHERE x + y + z IS NOT NULL",
    "all_faces": select_box_faces("tidy_boxes"),
    "viewed_faces": measured("all_faces JOIN tidy_viewers USING (scene_id)"),
    "viewer_verdicts": select_occlusion_flags(
        "viewed_faces", "viewed_faces", "viewer_id"
    ),
    "standard_report": """SELECT * FROM viewer_verdicts
        WHERE viewer_id IN (SELECT min(viewer_id) FROM tidy_viewers GROUP BY scene_id, x, y, z)""",
    "faces_in_sight": "SELECT * FROM viewer_verdicts WHERE d2 IS NOT NULL AND NOT los_hidden",
    "hiding_pairs": f"""SELECT f.scene_id, f.viewer_id, f.box_id, f.face, f.area,
        g.box_id AS blocker_box_id, g.face AS blocker_face, g.d2, g.slope
        FROM viewed_faces f JOIN viewed_faces g ON g.viewer_id = f.viewer_id AND {HIDES_BY_LOS}""",
    "fixed_faces": measured(
        "(SELECT *, 3::DOUBLE AS x, 3::DOUBLE AS y, 5::DOUBLE AS z FROM all_faces)"
    ),
    "fixed_verdicts": select_occlusion_flags("fixed_faces", "fixed_faces", "scene_id"),
    "checked_uploads": f"""SELECT DISTINCT *,
        CASE {format_each(f"WHEN NOT {IS_NUMBER} THEN '{{0}}'", BOX_FIELDS, " ")} END AS bad_column
        FROM box_uploads""",
    "accepted_uploads": f"""SELECT upload_id, row_no, scene_id, uploaded_at,
        {format_each("TRY_CAST({0} AS DOUBLE) AS {0}", BOX_FIELDS)}
        FROM checked_uploads WHERE bad_column IS NULL""",
    "winning_edits": """SELECT * FROM box_edits
        WHERE box_id IS NOT NULL AND edited_at IS NOT NULL AND op IN ('insert', 'update', 'delete')
        QUALIFY row_number() OVER (PARTITION BY box_id ORDER BY edited_at DESC, edit_id DESC) = 1""",
    "merged_boxes": f"""SELECT *, NULL::BIGINT AS last_edit_id FROM tidy_boxes ANTI JOIN winning_edits USING (box_id)
        UNION ALL SELECT box_id, scene_id, {format_each(FINITE_OR_NULL, BOX_FIELDS)}, edit_id FROM winning_edits WHERE op <> 'delete'""",
    "merged_faces": measured(
        f"({select_box_faces('merged_boxes')}) JOIN tidy_viewers USING (scene_id)"
    ),
    "merged_verdicts": select_occlusion_flags(
        "merged_faces", "merged_faces", "viewer_id"
    ),
    "tidy_checks": f"""SELECT DISTINCT check_id, box_id, face, {format_each(FINITE_OR_NULL, 'x, y, z')}, checked_at, seen
        FROM sight_checks""",
    "usable_checks": f"""SELECT * FROM ({measured('tidy_checks JOIN all_faces USING (box_id, face)')})
        WHERE d2 IS NOT NULL""",
    "faces_around_checks": f"""SELECT * FROM (
        {measured("(SELECT check_id, scene_id, x, y, z FROM usable_checks) JOIN all_faces USING (scene_id)")})
        WHERE d2 IS NOT NULL""",
    "located_points": """SELECT DISTINCT point_id, track_id, scene_id, x, y, z, recorded_at FROM track_points
        WHERE isfinite(x) AND isfinite(y) AND isfinite(z)""",
    "timed_points": """SELECT *, row_number() OVER track AS step,
        epoch_us(lead(recorded_at) OVER track) - epoch_us(recorded_at) AS micros_after,
        epoch_us(recorded_at) - epoch_us(lag(recorded_at) OVER track) AS micros_before
        FROM located_points WHERE recorded_at IS NOT NULL
        WINDOW track AS (PARTITION BY track_id ORDER BY recorded_at, point_id)""",
    "close_faces": f"SELECT * FROM ({measured('timed_points JOIN all_faces USING (scene_id)')}) WHERE d2 <= 144",
    "close_verdicts": select_occlusion_flags("close_faces", "close_faces", "point_id"),
    "split_lines": f"""SELECT file_id, line_no,
        CASE WHEN regexp_full_match(line_text, '({_CSV_FIELD_PATTERN})(,({_CSV_FIELD_PATTERN}))*') THEN [
            CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(',' || line_text, ',({_CSV_FIELD_PATTERN})', 1)] END AS fields
        FROM (SELECT DISTINCT * FROM report_lines)""",
    "header_places": f"""SELECT file_id,
        {format_each("len(fields) + 1 - list_position(list_reverse(fields), '{0}') AS at_{0}", REPORT_FIELDS)}
        FROM split_lines WHERE line_no = 1""",
    "named_fields": f"""SELECT file_id, line_no, {format_each("fields[at_{0}] AS {0}", REPORT_FIELDS)}
        FROM split_lines JOIN header_places USING (file_id) WHERE line_no > 1""",
    "report_rows": f"""SELECT file_id, line_no, TRY_CAST(box_id AS BIGINT) AS box_id, face,
        {format_each("TRY_CAST({0} AS DOUBLE) AS {0}", _NUMERIC_FIELDS)}, lower(visible) = 'true' AS visible
        FROM named_fields WHERE {format_each("{0} IS NOT NULL", REPORT_FIELDS, " AND ")}
        AND regexp_full_match(box_id, '[0-9]{{1,18}}') AND {format_each(IS_NUMBER, _NUMERIC_FIELDS, " AND ")}""",
}


def build_query(select: str, **extra_ctes: str) -> str:
    """Build a complete query by prepending every CTE that ``select`` depends on, directly or transitively."""
    required_ctes: list[str] = []
    for name, body in reversed({**_SHARED_CTES, **extra_ctes}.items()):
        if any(re.search(rf"\b{name}\b", sql) for sql in (select, *required_ctes)):
            required_ctes.insert(0, f"{name} AS ({body})")
    return (
        "WITH RECURSIVE " + ",\n".join(required_ctes) + "\n" + select
        if required_ctes
        else select
    )
