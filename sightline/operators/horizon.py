"""Horizon-based visibility.

A face is hidden if a face of another box is strictly nearer and steeper, in any direction. This is
computed in a single sweep outward from the eye that tracks a running top two: the steepest box so
far (``leader``) and the steepest face of any other box (``runner_up``).

Large views are partitioned into distance bands. The bands are swept in parallel, and each result is
then merged with the top two of all nearer bands.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from sightline.functions.faces import FACE_NUMBERS, in_mask
from sightline.operators.faces import measured_faces, with_squared_distances
from sightline.operators.frames import (
    PRECEDING_ROWS_FRAME,
    aggregate,
    over_clause,
    repartition_by_keys,
    top_n_per_group,
)
from sightline.operators.numbering import with_row_number
from sightline.operators.views import Views
from sightline.scratch import checkpoint
from sightline.settings import HOT_GROUP_ROWS

_TOP_TWO_COLUMNS = ("leader_box", "leader", "runner_up")
# Aggregates over a large scene's boxes, used to choose its distance bands.
SCENE_LAYOUT_AGGREGATES = {
    "scene_size": "count(*)",
    "middle_x": "avg(x_min)",
    "middle_y": "avg(y_min)",
    "radius": "sqrt(var_pop(x_min) + var_pop(y_min))",
}


def band_scale(df: DataFrame, box_count: str, relative_distance: str) -> str:
    """Return SQL for the number of bands per doubling of squared distance, or 0 for a small view.

    The scale grows with the square root of ``box_count``, which limits both band size and band count.
    A distant scene covers only about ``1 / relative_distance`` of a doubling, so the scale also grows
    with ``relative_distance``.
    """
    size_factor = f"floor(8 * sqrt({box_count} / {HOT_GROUP_ROWS.of(df)}))"
    return f"coalesce({size_factor} * floor(least(greatest({relative_distance}, 1D), 1e9D)), 0)"


def distance_band(dist_sq: str) -> str:
    """Return SQL for the index of the band that contains a squared distance."""
    return f"IF(band_scale = 0, 0L, floor(log2({dist_sq} + 1e-300D) * band_scale))"


def compute_scene_layouts(
    boxes: DataFrame, scene_keys: Sequence[str], *extra_aggs: str
) -> DataFrame:
    """Compute ``SCENE_LAYOUT_AGGREGATES`` and any ``extra_aggs`` for each scene in a single pass."""
    return aggregate(
        boxes,
        scene_keys,
        *(f"{expr} AS {name}" for name, expr in SCENE_LAYOUT_AGGREGATES.items()),
        *extra_aggs,
    )


def _hot_scene_layouts(views: Views) -> DataFrame:
    hot_scenes = broadcast(views.hot_scenes)
    if views.layouts is not None and views.thinned.set_aside is None:
        return views.layouts.join(hot_scenes, views.scene, "left_semi")
    return compute_scene_layouts(
        views.thinned.kept.join(hot_scenes, views.scene, "left_semi"), views.scene
    )


def _with_band_scale(pairs: DataFrame, views: Views) -> DataFrame:
    scale_expr = band_scale(
        pairs, "scene_size", "try_divide(hypot(x - middle_x, y - middle_y), radius)"
    )
    # Safe to broadcast: only hot scenes have a layout, and their number is bounded.
    with_layout = pairs.join(
        broadcast(checkpoint(_hot_scene_layouts(views))), views.scene, "left"
    )
    return with_layout.selectExpr(*pairs.columns, f"{scale_expr} AS band_scale")


def prepare_sweep_faces(views: Views) -> DataFrame:
    """Return the measured faces of every view, with a ``band`` column if any scene is large.

    Each box is shuffled once per band that its faces fall in, and is exploded into faces after the shuffle.
    """
    pairs = views.pairs_to_judge()
    if views.hot_scenes is None:
        return measured_faces(repartition_by_keys(pairs, *views.key))
    with_scale = _with_band_scale(pairs, views)
    band_cols = [f"band_{face_no}" for face_no in FACE_NUMBERS]
    mask_expr = " + ".join(
        f"IF({band_col} = band, {1 << face_no}, 0)"
        for face_no, band_col in enumerate(band_cols)
    )
    exploded = (
        with_squared_distances(with_scale)
        .selectExpr(
            "*",
            *(
                f"{distance_band(f'dist_sq_{face_no}')} AS {band_col}"
                for face_no, band_col in enumerate(band_cols)
            ),
        )
        .selectExpr(
            "*", f"explode(array_distinct(array({', '.join(band_cols)}))) AS band"
        )
        .filter("band IS NOT NULL")
        .selectExpr(*with_scale.columns, "band", f"{mask_expr} AS in_band")
    )
    return measured_faces(repartition_by_keys(exploded, *views.key, "band")).filter(
        in_mask("in_band")
    )


def _sweep_partition_keys(faces: DataFrame, view_keys: Sequence[str]) -> list[str]:
    return [*view_keys, "band"] if "band" in faces.columns else list(view_keys)


def _with_running_top_two(
    faces: DataFrame, partition_keys: Sequence[str], order_by: str
) -> DataFrame:
    """Add ``leader_box``, ``leader`` and ``runner_up``, computed over the preceding rows."""
    preceding_window = over_clause(partition_keys, order_by, PRECEDING_ROWS_FRAME)
    with_leader = faces.selectExpr(
        "*",
        f"max_by(box_id, steepness) {preceding_window} AS leader_box",
        f"max(steepness) {preceding_window} AS leader",
    )
    # When a face and the current leader belong to different boxes, the less steep one is a runner-up candidate.
    runner_up_candidate = "IF(box_id <> leader_box, least(leader, steepness), NULL)"
    return with_leader.selectExpr(
        "*", f"max({runner_up_candidate}) {preceding_window} AS runner_up"
    )


def _max_steepness_of_other_boxes(prefix: str = "") -> str:
    return f"IF({prefix}leader_box <> box_id, {prefix}leader, {prefix}runner_up)"


def _sweep_each_band(faces: DataFrame, view_keys: Sequence[str]) -> DataFrame:
    """Compute the ``sweep_horizon`` columns for each band independently."""
    partition_keys = _sweep_partition_keys(faces, view_keys)
    # Preceding faces at the same distance are never steeper, so they cannot affect visibility. They
    # could raise the horizon value, though, so it is taken from the first face at that distance.
    same_distance_window = over_clause(
        partition_keys, "dist_sq", "RANGE BETWEEN CURRENT ROW AND CURRENT ROW"
    )
    nearer_exprs = (
        f"first({name}) {same_distance_window} AS nearer_{name}"
        for name in _TOP_TWO_COLUMNS
    )
    return (
        _with_running_top_two(faces, partition_keys, "dist_sq, steepness")
        .selectExpr("*", *nearer_exprs)
        .selectExpr(
            *faces.columns,
            f"{_max_steepness_of_other_boxes('nearer_')} AS horizon",
            f"coalesce({_max_steepness_of_other_boxes()} > steepness, false) AS horizon_hidden",
            "coalesce(runner_up > steepness, false) AS outclassed",
        )
    )


def _merge_inner_bands(
    swept: DataFrame, faces: DataFrame, view_keys: Sequence[str]
) -> DataFrame:
    """Update each band's sweep results with the two steepest boxes of every nearer band in ``faces``."""
    band_keys = [*view_keys, "band"]
    box_steepness = aggregate(
        faces.filter("band_scale > 0"),
        [*band_keys, "box_id"],
        "max(steepness) AS steepness",
    )
    top_two = top_n_per_group(
        box_steepness, band_keys, "steepness DESC, box_id", 2, "place"
    )
    at_band_start = _with_running_top_two(top_two, view_keys, "band, place").filter(
        "place = 1"
    )
    inner_top_two = at_band_start.selectExpr(
        *band_keys, *(f"{name} AS inner_{name}" for name in _TOP_TWO_COLUMNS)
    )
    inner_horizon = _max_steepness_of_other_boxes("inner_")
    merged_exprs = {
        "horizon": f"greatest(horizon, {inner_horizon})",
        "horizon_hidden": f"horizon_hidden OR coalesce({inner_horizon} > steepness, false)",
        "outclassed": "outclassed OR coalesce(inner_runner_up > steepness, false)",
    }
    select_exprs = (
        f"{merged_exprs[name]} AS {name}" if name in merged_exprs else name
        for name in swept.columns
    )
    return swept.join(inner_top_two, band_keys, "left").selectExpr(*select_exprs)


def sweep_horizon(faces: DataFrame, view_keys: Sequence[str]) -> DataFrame:
    """Apply the horizon rule to measured faces, adding three columns.

    ``horizon`` is the maximum steepness among strictly nearer faces of other boxes, or null.
    ``horizon_hidden`` is true if the rule hides the face. ``outclassed`` is true only if two nearer
    boxes are steeper, in which case every face this one could hide under any rule is already below
    the horizon.
    """
    swept = _sweep_each_band(faces, view_keys)
    return (
        _merge_inner_bands(swept, faces, view_keys)
        if "band" in faces.columns
        else swept
    )


def find_horizon_candidates(faces: DataFrame, view_keys: Sequence[str]) -> DataFrame:
    """Run the horizon sweep and checkpoint the small subset of faces that are not ``outclassed``.

    ``has_steeper_peer`` and ``has_flatter_peer`` flag a steeper or flatter candidate at exactly the same distance.
    """
    same_distance_window = over_clause(
        _sweep_partition_keys(faces, view_keys),
        "dist_sq",
        "RANGE BETWEEN CURRENT ROW AND CURRENT ROW",
    )
    candidates = (
        _sweep_each_band(faces, view_keys)
        .filter("NOT outclassed")
        .selectExpr(
            "* EXCEPT (horizon)",
            f"max(steepness) {same_distance_window} > steepness AS has_steeper_peer",
            f"min(steepness) {same_distance_window} < steepness AS has_flatter_peer",
        )
    )
    candidates = checkpoint(candidates)
    if "band" not in faces.columns:
        return candidates
    # Single-band views are already final, so they skip the extra shuffle.
    multi_band = checkpoint(
        _merge_inner_bands(
            candidates.filter("band_scale > 0"), candidates, view_keys
        ).filter("NOT outclassed")
    )
    return candidates.filter("band_scale = 0").unionByName(multi_band)


def find_horizon_steps(views: Views) -> DataFrame:
    """Return the faces that are steeper than all preceding faces, numbered by distance as ``step_no``."""
    faces = prepare_sweep_faces(views)
    partition_keys = _sweep_partition_keys(faces, views.key)
    preceding_window = over_clause(
        partition_keys, "dist_sq, steepness DESC, box_id, face_no", PRECEDING_ROWS_FRAME
    )
    is_new_max = "coalesce(steepness > record, true)"
    columns = [*partition_keys, "box_id", "face_no", "dist_sq", "steepness"]
    steps = (
        faces.selectExpr(*columns, f"max(steepness) {preceding_window} AS record")
        .filter(is_new_max)
        .drop("record")
    )
    if "band" not in partition_keys:
        return steps.selectExpr(
            "*",
            f"bigint(row_number() {over_clause(partition_keys, 'dist_sq')}) AS step_no",
        )
    steps = checkpoint(steps)
    inner_band_max = aggregate(
        steps, partition_keys, "max(steepness) AS steepness"
    ).selectExpr(
        *partition_keys,
        f"max(steepness) {over_clause(views.key, 'band', PRECEDING_ROWS_FRAME)} AS record",
    )
    steps = checkpoint(steps.join(inner_band_max, partition_keys).filter(is_new_max))
    return with_row_number(steps, views.key, ["dist_sq"], "step_no")
