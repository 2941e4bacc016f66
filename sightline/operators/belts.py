"""Line-of-sight occlusion for very large views, with a cost proportional to the number of faces.

In a scene of N boxes, a sector is about sqrt(N) boxes deep. When much of the scene is visible, as on flat ground or
from high above, testing each face against its whole sector would cost O(N^1.5). Large views use three steps instead.

1. Before any shuffle, the steepest face that fills a sector is used to cull all faces behind and below it.
2. Sectors are split into belts (distance bands) a few boxes deep. Each face is tested against its own belt and the
   outer half of the previous one.
3. An outward sweep computes the envelope, the running maximum of steepness across belts. A face that is not occluded
   locally and reaches the envelope is visible, and needs no tests against nearer belts.

The remaining faces are unresolved. An inward sweep selects only the blockers steep enough to occlude one of them, and
steps 2 and 3 are repeated for both sets with much deeper belts. An outlier such as a mast or pit therefore adds only
a few tests, and only in its own sectors.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sightline.functions.faces import area
from sightline.operators.crowds import Sectors
from sightline.operators.faces import measured_faces
from sightline.operators.frames import (
    PRECEDING_ROWS_FRAME,
    aggregate,
    over_clause,
    break_codegen_stage,
    union,
)
from sightline.operators.line_of_sight import (
    BLOCKER_METRICS,
    IS_EXPOSED,
    find_unoccluded_in_sectors,
    build_face_cell_rule,
    unhidden,
)
from sightline.operators.sectors import (
    MAX_DIST_SQ,
    SMALL_VIEW_RESOLUTION,
    explode_to_sectors,
    get_eyes_with_sectors,
    sector_index,
)
from sightline.operators.skew import LookupTable, join_group_attributes
from sightline.operators.views import Views
from sightline.scratch import (
    checkpoint,
    checkpoint_with_aggregates,
    materialize_to_table,
)
from sightline.settings import SECTOR_BOXES

_DEEPENING = 32
# A box has about three exposed faces, and half of them are replicated to the next belt.
_ROWS_PER_BOX = 5
_FACE = ("box_id", "face_no", "copies", "area")


def _explode_unscreened_faces(pairs: DataFrame, views: Views) -> DataFrame:
    """Explode exposed faces to one row per ``sector`` spanned, culling rows hidden by the steepest sector-filling face."""
    exposed_faces = (
        measured_faces(pairs).filter(IS_EXPOSED).selectExpr("*", f"{area()} AS area")
    )
    columns = [
        *views.key_and_scene,
        *_FACE,
        "dx",
        "dy",
        "dz",
        *BLOCKER_METRICS,
        "belts",
        "belt_depth",
    ]
    exploded = explode_to_sectors(
        break_codegen_stage(exposed_faces.select(*columns, "sectors"))
    )
    sector_key = [*views.key, "sector"]
    occluders = aggregate(
        exploded.filter("fills_sector"),
        sector_key,
        "max(steepness) AS screen",
        f"max_by({MAX_DIST_SQ}, steepness) AS back_sq",
    )
    candidates = join_group_attributes(exploded, occluders, sector_key, "left").filter(
        "(steepness < screen AND dist_sq >= back_sq) IS NOT TRUE"
    )
    return candidates.selectExpr(
        *columns,
        "sector",
        f"{sector_index()} <=> sector AS is_target",
        "true AS is_blocker",
    )


def _assign_belts(faces: DataFrame, depth_factor: int) -> DataFrame:
    """Assign each face a ``belt``, replicating outer-half blockers to the next. ``is_last`` marks a blocker's last copy."""
    position = f"IF(belts > {depth_factor}, least(sqrt(dist_sq) / belt_depth / {depth_factor}, 1e15D), 0D)"
    with_belt_range = faces.selectExpr(
        "*",
        f"floor({position}) AS own_belt",
        f"floor({position} + IF(is_blocker, 0.5D, 0D)) AS last_belt",
    )
    return with_belt_range.selectExpr(
        "*", "explode(sequence(own_belt, last_belt)) AS belt"
    ).selectExpr(
        "* EXCEPT (is_target, own_belt, last_belt)",
        "is_target AND belt = own_belt AS is_target",
        "is_blocker AND belt = last_belt AS is_last",
    )


def _evaluate_belt_visibility(
    belt_faces: DataFrame, view_key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the targets unoccluded within their belt, with an ``in_doubt`` flag, and each belt's ``peak`` steepness."""
    sector_key = [*view_key, "sector"]
    belt_key = [*view_key, "sector", "belt"]
    peaks = aggregate(
        belt_faces,
        belt_key,
        "max(IF(is_last, steepness, NULL)) AS peak",
        "count(*) AS size",
    )
    envelopes = peaks.selectExpr(
        "*",
        f"max(peak) {over_clause(sector_key, 'belt', PRECEDING_ROWS_FRAME)} AS envelope",
    )
    belt_stats, num_belts, max_belt_size = checkpoint_with_aggregates(
        envelopes, "count(*)", "coalesce(max(size), 0)"
    )
    skew_threshold = _ROWS_PER_BOX * SECTOR_BOXES.of(belt_faces)
    candidate_sets = Sectors(
        belt_faces.na.fill(0),
        [*view_key, "belt"],
        max_belt_size > skew_threshold,
        str(skew_threshold),
    ).meetings(
        lambda faces: faces.filter("is_target"),
        lambda faces: faces.filter("is_blocker"),
        build_face_cell_rule(),
    )
    unoccluded = union(
        unhidden(*candidate_set).select(*belt_faces.columns)
        for candidate_set in candidate_sets
    )
    with_envelope = LookupTable(
        belt_stats.select(*belt_key, "envelope"), num_belts
    ).onto(unoccluded, belt_key, is_even=max_belt_size <= skew_threshold)
    flagged = with_envelope.selectExpr(
        *belt_faces.columns, "coalesce(steepness < envelope, false) AS in_doubt"
    )
    return materialize_to_table(flagged), belt_stats


def _find_cross_belt_blockers(
    belt_faces: DataFrame,
    belt_stats: DataFrame,
    unresolved: DataFrame,
    view_key: Sequence[str],
) -> DataFrame:
    """Return the blockers that are steeper than an unresolved face in a farther belt of the same sector."""
    sector_key = [*view_key, "sector"]
    belt_key = [*view_key, "sector", "belt"]
    belt_bounds = aggregate(
        union([belt_stats, unresolved]),
        belt_key,
        "max(peak) AS peak",
        "min(steepness) AS low",
    )
    with_running_min = belt_bounds.selectExpr(
        "*",
        f"min(low) {over_clause(sector_key, 'belt DESC', PRECEDING_ROWS_FRAME)} AS lowest_beyond",
    )
    blocking_belts = with_running_min.filter("peak > lowest_beyond").select(
        *belt_key, "lowest_beyond"
    )
    return join_group_attributes(
        belt_faces.filter("is_last"), blocking_belts, belt_key
    ).filter("steepness > lowest_beyond")


def find_visible_faces_by_belt(pairs: DataFrame, views: Views) -> DataFrame:
    """Return the unoccluded faces, given box-eye pairs with the eye's ``sectors``, ``belts`` and ``belt_depth``."""
    faces = materialize_to_table(_explode_unscreened_faces(checkpoint(pairs), views))
    depth_factor = 1
    visible_dfs = []
    face_columns = faces.drop("is_target", "is_blocker").columns
    while True:
        belt_faces = _assign_belts(faces, depth_factor)
        unoccluded, belt_stats = _evaluate_belt_visibility(belt_faces, views.key)
        visible_dfs.append(unoccluded.filter("NOT in_doubt"))
        unresolved = unoccluded.filter("in_doubt")
        if unresolved.isEmpty():
            return union(visible_dfs)
        targets = unresolved.selectExpr(
            *face_columns, "true AS is_target", "false AS is_blocker"
        )
        blockers = _find_cross_belt_blockers(
            belt_faces, belt_stats, unresolved, views.key
        ).selectExpr(*face_columns, "false", "true")
        faces = materialize_to_table(targets.union(blockers))
        depth_factor = depth_factor * _DEEPENING


def find_unoccluded_faces(views: Views) -> DataFrame:
    """Return the target boxes' faces that pass the line-of-sight test, with ``dist_sq``, ``steepness`` and ``area``.

    Only very large views are split into belts, so the query plan stays simple when there are none.
    """
    eyes = get_eyes_with_sectors(views, SMALL_VIEW_RESOLUTION)
    large_view_dfs = []
    if "belts" in eyes.columns and not eyes.filter("belts > 0").isEmpty():
        large_view_dfs.append(
            find_visible_faces_by_belt(
                views.pairs_to_judge(eyes.filter("belts > 0")), views
            )
        )
        eyes = eyes.filter("belts = 0")
    regular_view_faces = find_unoccluded_in_sectors(
        Sectors.of(views, views.pairs_to_judge(eyes.drop("belts", "belt_depth")))
    )
    columns = [*views.key_and_scene, *_FACE, "dist_sq", "steepness"]
    return union(
        faces.select(*columns)
        for faces in (
            regular_view_faces.selectExpr("*", f"{area()} AS area"),
            *large_view_dfs,
        )
    )
