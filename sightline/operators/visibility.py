"""Face visibility under either set of occlusion rules, and the flat report built from it."""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import DataFrame

from sightline.functions import faces as fx
from sightline.functions.faces import AXES, BOX_COORDINATES, CORNER_COLUMNS
from sightline.operators.belts import find_unoccluded_faces
from sightline.operators.faces import (
    filter_self_occluded_faces,
    explode_faces,
    with_offsets_and_footprints,
)
from sightline.operators.horizon import find_horizon_candidates, prepare_sweep_faces
from sightline.operators.line_of_sight import BLOCKER_METRICS, unhidden
from sightline.operators.views import Views
from sightline.settings import HOT_GROUP_ROWS, partitions

VIEWER_COLUMNS = tuple(f"viewer_{axis}" for axis in AXES)
# Report columns, in export order.
REPORT_COLUMNS = ("box_id", "face", *CORNER_COLUMNS, *VIEWER_COLUMNS, "visible")


class OcclusionRules(str, Enum):
    """The set of occlusion rules to apply."""

    BOTH = "both"
    LINE_OF_SIGHT = "los"


def find_candidate_faces(views: Views, predicate: str = "true") -> DataFrame:
    """Return the few faces that are above the horizon or could occlude one that is, with a ``horizon_hidden`` flag."""
    faces = prepare_sweep_faces(views).filter(predicate)
    band_columns = [
        column for column in ("band", "band_scale") if column in faces.columns
    ]
    projected_faces = faces.selectExpr(
        *views.key_and_scene,
        *band_columns,
        "box_id",
        "copies",
        "face_no",
        "dist_sq",
        "steepness",
        *BOX_COORDINATES,
        *AXES,
    )
    return find_horizon_candidates(projected_faces, views.key)


def filter_visible_candidates(
    candidates: DataFrame, view_key: Sequence[str]
) -> DataFrame:
    """Return the candidate faces that neither rule occludes.

    A face that passes the horizon rule can only be occluded by a face at exactly the same distance or by
    its own box. Self-occlusion is decided from the row alone, so only equidistant faces are joined.
    """
    dropped_columns = (
        *BOX_COORDINATES,
        *AXES,
        "band",
        "band_scale",
        "horizon_hidden",
        "outclassed",
    )
    output_columns = candidates.drop(
        *dropped_columns, "has_steeper_peer", "has_flatter_peer"
    ).columns
    faces = with_offsets_and_footprints(candidates)
    above_horizon = faces.filter("NOT horizon_hidden")
    target_columns = list(
        dict.fromkeys([*output_columns, "dx", "dy", *BLOCKER_METRICS])
    )
    targets = filter_self_occluded_faces(
        above_horizon.filter("has_steeper_peer"), target_columns
    ).selectExpr("*", "dist_sq AS ring")
    blockers = faces.filter("has_flatter_peer").selectExpr("*", "dist_sq AS ring")
    visible_targets = unhidden(targets, blockers, [*view_key, "ring"]).select(
        output_columns
    )
    return filter_self_occluded_faces(
        above_horizon.filter("NOT has_steeper_peer"), output_columns
    ).union(visible_targets)


def seen_faces(
    views: Views, rules: OcclusionRules = OcclusionRules.LINE_OF_SIGHT
) -> DataFrame:
    """Return the measured faces visible to each viewer, with ``dist_sq`` and ``steepness``.

    When only the line-of-sight rule applies, the result also includes ``area``.
    """
    views = views.without_overtopped()
    columns = [*views.key_and_scene, "box_id", "face_no", "dist_sq", "steepness"]
    if OcclusionRules(rules) is OcclusionRules.BOTH:
        visible_faces = filter_visible_candidates(
            find_candidate_faces(views, "NOT under_top"), views.key
        ).selectExpr(*columns)
    else:
        visible_faces = find_unoccluded_faces(views).selectExpr(*columns, "area")
    return views.thinned.restore(visible_faces)


def judge(views: Views, rules: OcclusionRules, by_box: bool = False) -> DataFrame:
    """Return every box-viewer pair in each scene, with the bitmask ``seen`` of visible faces. See ``Views.mark``."""
    return views.mark(seen_faces(views, rules), "seen", by_box)


def flatten_report(marked_pairs: DataFrame, *leading_columns: str) -> DataFrame:
    """Explode each row from ``judge`` into six report rows. Rows with missing coordinates are reported as visible."""
    return explode_faces(marked_pairs).selectExpr(
        *leading_columns,
        "box_id",
        f"{fx.face_name()} AS face",
        *fx.corner_select_exprs(),
        *(f"{axis} AS viewer_{axis}" for axis in AXES),
        f"{fx.in_mask('seen')} OR NOT {fx.has_face_and_eye_coordinates()} AS visible",
    )


def order_report(
    marked_pairs: DataFrame,
    pair_count: int,
    *leading_columns: str,
    several_eyes: bool = False,
) -> DataFrame:
    """Return the report globally sorted by the leading columns, box, face, then viewer position.

    Boxes are sorted before the explode, which emits faces in order. A second sort is only needed if a box can
    have multiple viewers (``several_eyes``). Range partitioning samples ``marked_pairs``, so checkpoint it first.
    The views' ``pair_count`` determines the partition count: a report small enough for one task becomes one file.
    """
    num_partitions = min(
        partitions(marked_pairs), 1 + 6 * pair_count // HOT_GROUP_ROWS.of(marked_pairs)
    )
    range_partitioned = marked_pairs.repartitionByRange(
        num_partitions, *leading_columns, "box_id"
    )
    report = flatten_report(
        range_partitioned.sortWithinPartitions(*leading_columns, "box_id"),
        *leading_columns,
    )
    return (
        report.sortWithinPartitions(*leading_columns, "box_id", "face", *VIEWER_COLUMNS)
        if several_eyes
        else report
    )
