"""Jobs that apply and compare the two occlusion rules, and evaluate changes to eye height or boxes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sightline.functions import faces as fx
from sightline.functions.faces import AXES, BOX_COORDINATES
from sightline.functions.numbers import filled
from sightline.functions.sight import steepness_to_angle
from sightline.operators import edits
from sightline.operators.belts import find_unoccluded_faces
from sightline.operators.faces import explode_faces, filter_located_eyes, measured_faces
from sightline.operators.frames import aggregate, over_clause, union
from sightline.operators.history import compute_visible_periods
from sightline.operators.horizon import (
    prepare_sweep_faces,
    find_horizon_steps,
    sweep_horizon,
)
from sightline.operators.skew import LookupTable
from sightline.operators.views import Views
from sightline.operators.visibility import (
    OcclusionRules,
    filter_visible_candidates,
    find_candidate_faces,
    flatten_report,
    judge,
    seen_faces,
)
from sightline.plans.common import (
    DISTANCE_AND_ANGLE,
    FACE_NAME_COLUMN,
    load_distinct_views,
    load_stored_boxes,
    load_stored_views,
    with_scene_kind,
)
from sightline.scratch import checkpoint
from sightline.settings import increase_shuffle_partitions
from sightline.sources.store import Output
from sightline.sources.tables import read_boxes, read_table, read_viewers


def horizon_occlusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the horizon rule: return the maximum angle of nearer boxes and whether each face is below it."""
    views = load_stored_views(spark, data_dir)
    face_key = ("viewer_id", "box_id", "face_no")
    horizons = sweep_horizon(prepare_sweep_faces(views), views.key)
    measured = views.thinned.restore(
        horizons.selectExpr(*face_key, "horizon", "horizon_hidden")
    )
    incomplete_pairs = views.all_pairs().filter(
        f"NOT {filled(*BOX_COORDINATES, *AXES)}"
    )
    unmeasured = (
        explode_faces(incomplete_pairs)
        .filter(f"NOT {fx.has_face_and_eye_coordinates()}")
        .selectExpr(*face_key, "false AS horizon_hidden")
    )
    return union([measured, unmeasured]).selectExpr(
        "viewer_id",
        "box_id",
        FACE_NAME_COLUMN,
        f"{steepness_to_angle('horizon')} AS horizon_angle",
        "horizon_hidden",
    )


def los_occlusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the line-of-sight rule, for every stored viewer."""
    return explode_faces(
        judge(load_stored_views(spark, data_dir), OcclusionRules.LINE_OF_SIGHT)
    ).selectExpr(
        "viewer_id",
        "box_id",
        FACE_NAME_COLUMN,
        f"{fx.has_face_and_eye_coordinates()} AS measured",
        f"measured AND NOT {fx.in_mask('seen')} AS los_hidden",
    )


def rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per viewer, the faces on which the two rules agree and disagree.

    The categories are derived from the visible face count under each rule set, which avoids a self-join on faces.
    """
    views = load_stored_views(spark, data_dir)
    candidates = find_candidate_faces(views)
    viewer_key = ("viewer_id", "scene_id")
    partial_counts = union(
        [
            views.eyes.selectExpr(*viewer_key),
            explode_faces(views.all_pairs()).selectExpr(
                *viewer_key,
                "1L AS faces",
                f"bigint({fx.has_face_and_eye_coordinates()}) AS measured",
            ),
            candidates.filter("NOT horizon_hidden").selectExpr(
                *viewer_key, "copies AS above"
            ),
            find_unoccluded_faces(views).selectExpr(*viewer_key, "copies AS clear"),
            filter_visible_candidates(candidates, views.key).selectExpr(
                *viewer_key, "copies AS seen"
            ),
        ]
    )
    agg_exprs = (
        f"coalesce(sum({name}), 0) AS {name}"
        for name in ("faces", "measured", "above", "clear", "seen")
    )
    return aggregate(partial_counts, viewer_key, *agg_exprs).selectExpr(
        *viewer_key,
        "faces - measured AS unmeasured",
        "measured - above - clear + seen AS hidden_by_both",
        "clear - seen AS horizon_only",
        "above - seen AS los_only",
        "seen AS hidden_by_neither",
    )


def visibility_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the standard report by scene kind and face, with subtotals labelled ALL."""
    views = load_distinct_views(spark, data_dir)
    report = flatten_report(judge(views, OcclusionRules.BOTH), "scene_id")
    per_scene = aggregate(
        report, ["scene_id", "face"], "count(*) AS judged", "count_if(visible) AS seen"
    )
    agg_exprs = (
        "count(DISTINCT scene_id) AS scene_count",
        "sum(judged) AS faces",
        "sum(seen) AS visible_faces",
    )
    return (
        with_scene_kind(per_scene, data_dir)
        .cube("kind", "face")
        .agg(*map(expr, agg_exprs))
        .filter("faces > 0")
        .na.fill("ALL", ["kind", "face"])
        .selectExpr("*", "visible_faces / faces AS visible_share")
    )


def horizon_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the faces that raise each viewer's horizon, numbered by increasing distance."""
    return find_horizon_steps(load_stored_views(spark, data_dir)).selectExpr(
        "viewer_id", "step_no", "box_id", FACE_NAME_COLUMN, *DISTANCE_AND_ANGLE
    )


def skyline_by_bearing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each viewer's skyline: the face with the highest elevation angle in each one-degree bearing bucket."""
    faces = measured_faces(load_stored_views(spark, data_dir).pairs_to_judge()).filter(
        "dist_sq > 0"
    )
    skyline = aggregate(
        faces.selectExpr(
            "*", "int(pmod(floor(degrees(atan2(dy, dx)) + 0.5D), 360)) AS bearing"
        ),
        ["viewer_id", "bearing"],
        "sum(copies) AS faces",
        "min(struct(-steepness AS flatness, dist_sq, box_id, face_no)) AS highest",
    )
    return skyline.selectExpr(
        "*", "highest.*", "0D - highest.flatness AS steepness"
    ).selectExpr(
        "viewer_id", "bearing", "faces", "box_id", FACE_NAME_COLUMN, *DISTANCE_AND_ANGLE
    )


def eye_height_sweep(
    spark: SparkSession, data_dir: str, lifts: Sequence[int] = (2, 8, 32)
) -> DataFrame:
    """Compute each viewer's visibility under both rules at each height offset, to help choose a mast height."""
    offsets_sql = ", ".join(str(int(lift)) for lift in sorted({0, *lifts}))
    viewers = (
        filter_located_eyes(read_viewers(spark, data_dir))
        .selectExpr("*", f"explode(array({offsets_sql})) AS lift")
        .selectExpr("viewer_id", "lift", "scene_id", "x", "y", "z + lift AS z")
    )
    views = Views(load_stored_boxes(spark, data_dir), viewers, ["viewer_id", "lift"])
    face_masks = aggregate(
        seen_faces(views, OcclusionRules.BOTH),
        [*views.key, "box_id"],
        f"{fx.face_mask_agg()} AS seen",
    )
    counts = aggregate(
        face_masks.selectExpr(
            "*",
            f"max(IF(lift = 0, seen, 0)) {over_clause(['viewer_id', 'box_id'])} AS unlifted",
        ),
        views.key,
        "sum(bit_count(seen)) AS visible_faces",
        "count(*) AS visible_boxes",
        "sum(bit_count(seen & ~unlifted)) AS gained",
    )
    return viewers.selectExpr(*views.key).join(counts, views.key, "left").na.fill(0)


def edit_visibility_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the faces that each viewer would gain or lose by line of sight if the edits were applied.

    Only scenes affected by an edit are evaluated, with the before and after snapshots in a single pass.
    """
    boxes = load_stored_boxes(spark, data_dir)
    edit_log = read_table(spark, data_dir, "box_edits")
    # Both snapshots are built before their views are counted, so size the shuffle for at most two rows per box plus one per edit.
    increase_shuffle_partitions(boxes, 2 * boxes.count() + edit_log.count())
    latest_versions = edits.get_latest_versions(edit_log)
    changes = checkpoint(
        edits.filter_newer_than_stored(latest_versions, edits.to_base_versions(boxes))
    )
    edited_boxes = changes.selectExpr("box_id", "true AS box_edited")
    affected_scenes = LookupTable(edits.get_affected_scenes(changes))
    stored_boxes = (
        affected_scenes.onto(boxes, ["scene_id"])
        .join(edited_boxes, "box_id", "left")
        .selectExpr(
            *boxes.columns,
            "explode(IF(box_edited, array(false), array(false, true))) AS after",
        )
    )
    snapshots = checkpoint(
        union(
            [
                stored_boxes,
                edits.get_active_boxes(changes).selectExpr("*", "true AS after"),
            ]
        )
    )
    viewers = read_viewers(spark, data_dir).selectExpr(
        "*", "explode(array(false, true)) AS after"
    )
    visible_faces = seen_faces(
        Views(snapshots, viewers, ["viewer_id", "after"], ["scene_id", "after"])
    )
    deltas = aggregate(
        visible_faces,
        ["viewer_id", "box_id", "face_no"],
        "sum(IF(after, 1, -1)) AS gain",
    ).filter("gain <> 0")
    return deltas.join(edited_boxes, "box_id", "left").selectExpr(
        "viewer_id",
        "box_id",
        FACE_NAME_COLUMN,
        "IF(gain > 0, 'gained', 'lost') AS change_type",
        "box_edited IS NOT NULL AS box_edited",
    )


def visibility_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the edit log and return the periods during which each face was in each viewer's line of sight.

    Periods are half-open: ``[start, end)``. A null start precedes all edits, and a null end means that the
    period is still open. Writes ``box_versions``, every version of each box with its validity period (SCD Type 2).
    """
    versions = checkpoint(
        edits.build_version_history(
            read_boxes(spark, data_dir), read_table(spark, data_dir, "box_edits")
        )
    )
    timestamped_versions = versions.selectExpr(
        "* EXCEPT (since, until)", *edits.validity_timestamp_exprs("valid")
    )
    Output(spark, out_dir).table("box_versions").replace(timestamped_versions)
    periods = compute_visible_periods(
        versions.drop("last_edit_id"), read_viewers(spark, data_dir)
    )
    return periods.selectExpr(
        "viewer_id",
        "box_id",
        FACE_NAME_COLUMN,
        "period_no",
        *edits.validity_timestamp_exprs("seen"),
    )
