"""Brute-force DuckDB SQL reference queries for the occlusion rules and their comparisons."""

from sightline.plans.common_sql import (
    BOX_FIELDS,
    FINITE_OR_NULL,
    HIDES_BY_LOS,
    format_each,
    select_box_faces,
    select_occlusion_flags,
    measured,
    build_query,
)

HORIZON_OCCLUSION = build_query("""SELECT viewer_id, box_id, face,
        (SELECT max(g.angle) FROM viewed_faces g
        WHERE g.viewer_id = f.viewer_id AND g.box_id <> f.box_id AND g.d2 < f.d2)
        AS horizon_angle, horizon_hidden
    FROM viewer_verdicts f""")

LOS_OCCLUSION = build_query(
    "SELECT viewer_id, box_id, face, d2 IS NOT NULL AS measured, los_hidden FROM viewer_verdicts"
)

RULE_COMPARISON = build_query(
    """SELECT viewer_id, scene_id,
        count(face) FILTER (d2 IS NULL) AS unmeasured,
        count(d2) FILTER (horizon_hidden AND los_hidden) AS hidden_by_both,
        count(d2) FILTER (horizon_hidden AND NOT los_hidden) AS horizon_only,
        count(d2) FILTER (los_hidden AND NOT horizon_hidden) AS los_only,
        count(d2) FILTER (visible) AS hidden_by_neither
    FROM tidy_viewers LEFT JOIN viewer_verdicts USING (viewer_id, scene_id) GROUP BY ALL"""
)

VISIBILITY_ROLLUP = build_query(
    """SELECT coalesce(tidy_kind, 'ALL') AS kind, coalesce(side, 'ALL') AS face,
        count(DISTINCT scene_id) AS scene_count,
        count(*) AS faces, count(*) FILTER (visible) AS visible_faces, visible_faces / faces AS visible_share
    FROM with_kind GROUP BY CUBE (tidy_kind, side) HAVING faces > 0""",
    with_kind="""SELECT scene_id, face AS side, visible,
        coalesce(nullif(lower(trim(kind, ' ')), ''), 'unknown') AS tidy_kind
        FROM standard_report LEFT JOIN scenes USING (scene_id)""",
)

HORIZON_PROFILE = build_query(
    """SELECT viewer_id, row_number() OVER (PARTITION BY viewer_id ORDER BY d2) AS step_no, box_id, face, distance_2d,
        angle
    FROM (SELECT * FROM viewed_faces WHERE d2 IS NOT NULL QUALIFY coalesce(slope > max(slope) OVER (
        PARTITION BY viewer_id ORDER BY d2, slope DESC, box_id, face
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))"""
)

SKYLINE_BY_BEARING = build_query(
    """SELECT viewer_id, bearing, count(*) OVER (PARTITION BY viewer_id, bearing) AS faces, box_id, face, distance_2d,
        angle
    FROM (SELECT *, (round(degrees(atan2(cy - y, cx - x)))::INTEGER + 360) % 360 AS bearing FROM viewed_faces
        WHERE d2 > 0)
    QUALIFY row_number() OVER (PARTITION BY viewer_id, bearing ORDER BY slope DESC, d2, box_id, face) = 1"""
)

EYE_HEIGHT_SWEEP = build_query(
    """SELECT e.viewer_id, e.lift, count(s.face) AS visible_faces, count(DISTINCT s.box_id) AS visible_boxes,
        count(s.face) - count(low.face) AS gained
    FROM lifted e LEFT JOIN lifted_sight s ON (s.viewer_id, s.lift) = (e.viewer_id, e.lift)
    LEFT JOIN lifted_sight low
        ON low.lift = 0 AND low.viewer_id = s.viewer_id AND low.box_id = s.box_id AND low.face = s.face
    GROUP BY ALL""",
    lifted="""SELECT viewer_id, lift, scene_id, x, y, z + lift AS z
        FROM located_viewers, (VALUES (0), (2), (8), (32)) t(lift)""",
    lifted_faces=measured("lifted JOIN all_faces USING (scene_id)"),
    lifted_sight=f"""SELECT * FROM ({select_occlusion_flags('lifted_faces', 'lifted_faces', 'viewer_id, lift')})
        WHERE visible AND d2 IS NOT NULL""",
)

EDIT_VISIBILITY_CHANGES = build_query(
    """SELECT *, box_id IN (SELECT box_id FROM winning_edits) AS box_edited FROM (
        SELECT *, 'gained' AS change_type FROM (FROM seen_after EXCEPT FROM seen_before)
        UNION ALL SELECT *, 'lost' FROM (FROM seen_before EXCEPT FROM seen_after))""",
    seen_before="SELECT viewer_id, box_id, face FROM faces_in_sight",
    seen_after="SELECT viewer_id, box_id, face FROM merged_verdicts WHERE d2 IS NOT NULL AND NOT los_hidden",
)

# Recompute a scene's visibility at every edit timestamp of any box that has ever belonged to it.
VISIBILITY_HISTORY = build_query(
    """SELECT viewer_id, box_id, face,
        row_number() OVER (PARTITION BY viewer_id, box_id, face ORDER BY min(state_no)) AS period_no,
        first(instant ORDER BY state_no) AS seen_from, last(next_instant ORDER BY state_no) AS seen_until
    FROM (SELECT *, state_no - row_number() OVER (PARTITION BY viewer_id, box_id, face ORDER BY state_no) AS spell
        FROM seen_in_states) GROUP BY viewer_id, box_id, face, spell""",
    box_log=f"""SELECT *, NULL::TIMESTAMPTZ AS edited_at, NULL::BIGINT AS edit_id, 'insert' AS op FROM tidy_boxes
        UNION ALL SELECT box_id, scene_id, {format_each(FINITE_OR_NULL, BOX_FIELDS)}, edited_at, edit_id, op FROM box_edits
        WHERE box_id IS NOT NULL AND edited_at IS NOT NULL AND op IN ('insert', 'update', 'delete')""",
    ever_there="SELECT DISTINCT scene_id AS place, box_id FROM box_log",
    scene_states="""SELECT *, row_number() OVER (ORDER BY place, instant NULLS FIRST) AS state_no,
            lead(instant) OVER (PARTITION BY place ORDER BY instant NULLS FIRST) AS next_instant
        FROM (SELECT DISTINCT place, edited_at AS instant FROM ever_there JOIN box_log USING (box_id))""",
    state_boxes=f"""SELECT state_no AS scene_id, box_id, {BOX_FIELDS} FROM (
        SELECT * FROM scene_states JOIN ever_there USING (place) JOIN box_log USING (box_id)
        WHERE edited_at IS NULL OR edited_at <= instant
        QUALIFY row_number() OVER (PARTITION BY state_no, box_id ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1
        ) WHERE op <> 'delete' AND scene_id = place""",
    state_viewers="""SELECT state_no AS scene_id, state_no, instant, next_instant, viewer_id, x, y, z
        FROM scene_states JOIN located_viewers ON place = located_viewers.scene_id""",
    state_faces=measured(
        f"({select_box_faces('state_boxes')}) JOIN state_viewers USING (scene_id)"
    ),
    seen_in_states=f"""SELECT * FROM state_faces f WHERE d2 IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM state_faces g WHERE g.state_no = f.state_no AND g.viewer_id = f.viewer_id AND {HIDES_BY_LOS})""",
)
