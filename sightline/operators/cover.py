"""Greedy set cover: select a small set of viewers that together see every face visible to any viewer in their scene."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sightline.operators.frames import (
    aggregate,
    over_clause,
    repartition_by_keys,
    union,
)
from sightline.operators.skew import LookupTable, join_group_attributes
from sightline.scratch import checkpoint, materialize_to_table
from sightline.settings import HOT_GROUP_ROWS

_PICKS_SCHEMA = "scene_id BIGINT, viewer_id BIGINT, new_faces BIGINT"


def _cover_small_scene(sightings: pa.Table) -> pa.Table:
    viewer_ids, viewer_idx = np.unique(
        sightings["viewer_id"].to_numpy(), return_inverse=True
    )
    box_ids, box_idx = np.unique(sightings["box_id"].to_numpy(), return_inverse=True)
    uncovered = sightings["seen"].to_numpy()
    picked_ids, picked_gains = [], []
    while uncovered.any():
        gains = np.bincount(viewer_idx, weights=np.bitwise_count(uncovered))
        best_idx = gains.argmax()
        picked_ids.append(viewer_ids[best_idx])
        picked_gains.append(int(gains[best_idx]))
        covered = np.zeros(len(box_ids), uncovered.dtype)
        covered[box_idx[viewer_idx == best_idx]] = uncovered[viewer_idx == best_idx]
        uncovered = uncovered & ~covered[box_idx]
    return pa.table(
        {
            "scene_id": sightings["scene_id"][: len(picked_ids)],
            "viewer_id": picked_ids,
            "new_faces": picked_gains,
        }
    )


def _find_newly_covered(
    sightings: DataFrame, picks: DataFrame, covered: DataFrame
) -> DataFrame:
    """Return the boxes where the picked viewers see faces not yet ``covered``, with those faces as the bitmask ``added``."""
    picked_sightings = (
        join_group_attributes(sightings, picks.select("viewer_id"), ["viewer_id"])
        .join(covered, "box_id", "left")
        .na.fill(0)
    )
    return picked_sightings.selectExpr(
        "box_id", "covered", "seen & ~covered AS added"
    ).filter("added <> 0")


def _compute_marginal_gains(
    sightings: DataFrame, face_count_expr: str, box_count_expr: str
) -> DataFrame:
    """Compute each viewer's marginal ``gain`` in faces, and the number of ``boxes`` those faces belong to."""
    return aggregate(
        sightings,
        ["scene_id", "viewer_id"],
        f"sum({face_count_expr}) AS gain",
        f"sum({box_count_expr}) AS boxes",
    )


def _find_large_scenes(gains: DataFrame) -> LookupTable:
    scene_sizes = aggregate(gains, ["scene_id"], "sum(boxes) AS size")
    return LookupTable(
        scene_sizes.filter(f"size > {HOT_GROUP_ROWS.of(gains)}").drop("size")
    )


def _pick_in_large_scenes(sightings: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Pick one viewer per pass in each scene too large for a single task. Return the picks and the uncovered sightings."""
    gains = checkpoint(_compute_marginal_gains(sightings, "bit_count(seen)", "1"))
    large_scenes = _find_large_scenes(gains)
    if not large_scenes.rows:
        return [], sightings
    large_scene_rows = materialize_to_table(large_scenes.onto(sightings, ["scene_id"]))
    small_scene_rows = large_scenes.onto(sightings, ["scene_id"], "left_anti")
    picks = []
    covered = sightings.selectExpr("box_id", "seen AS covered").limit(0)
    while large_scenes.rows:
        gains = large_scenes.onto(gains, ["scene_id"])
        best_viewer_aggs = (
            "min_by(viewer_id, struct(-gain, viewer_id)) AS viewer_id",
            "max(gain) AS new_faces",
        )
        picks.append(checkpoint(aggregate(gains, ["scene_id"], *best_viewer_aggs)))
        newly_covered = LookupTable(
            _find_newly_covered(large_scene_rows, picks[-1], covered)
        )
        affected = newly_covered.onto(large_scene_rows, ["box_id"]).filter(
            "seen & added <> 0"
        )
        gain_deltas = _compute_marginal_gains(
            affected, "-bit_count(seen & added)", "-int(seen & ~(covered | added) = 0)"
        )
        gains = materialize_to_table(
            _compute_marginal_gains(
                union([gains, gain_deltas]), "gain", "boxes"
            ).filter("gain > 0")
        )
        masks = union(
            [covered, newly_covered.table.selectExpr("box_id", "added AS covered")]
        )
        covered = materialize_to_table(
            aggregate(masks, ["box_id"], "bit_or(covered) AS covered")
        )
        large_scenes = _find_large_scenes(gains)
    with_coverage = join_group_attributes(large_scene_rows, covered, ["box_id"], "left")
    remaining = with_coverage.selectExpr(
        "scene_id", "viewer_id", "box_id", "seen & ~coalesce(covered, 0) AS seen"
    )
    return picks, union(
        [remaining, small_scene_rows.select(*remaining.columns)]
    ).filter("seen <> 0")


def greedy_set_cover(sightings: DataFrame) -> DataFrame:
    """Return each scene's viewers in pick order, given rows of ``viewer_id``, ``box_id`` and the bitmask ``seen``.

    Large scenes update each viewer's gain incrementally, subtracting only what each pick covers. Once the
    remainder of a scene is small enough, which most scenes are from the start, a single task finishes it.
    """
    picks, remaining = _pick_in_large_scenes(materialize_to_table(sightings))
    picks.append(
        repartition_by_keys(remaining, "scene_id")
        .groupBy("scene_id")
        .applyInArrow(_cover_small_scene, _PICKS_SCHEMA)
    )
    # Gains never increase and ties go to the smaller id, so sorting recovers the pick order.
    pick_order_window = over_clause(["scene_id"], "new_faces DESC, viewer_id")
    return union(picks).selectExpr(
        "scene_id",
        f"row_number() {pick_order_window} AS pick_no",
        "viewer_id",
        "new_faces",
        f"sum(new_faces) {pick_order_window} AS covered_faces",
    )
