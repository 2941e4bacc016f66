"""Mesh simplification: merges faces into fewer, larger quads for scenes too large to render face by face."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sightline.functions import faces as fx
from sightline.functions.faces import AXES
from sightline.functions.numbers import literal
from sightline.operators.faces import explode_faces
from sightline.operators.frames import aggregate, repartition_by_keys
from sightline.operators.intervals import merge_intervals
from sightline.operators.meshes import material_of
from sightline.operators.skew import LookupTable
from sightline.scratch import checkpoint_with_aggregates
from sightline.settings import HOT_GROUP_ROWS, increase_shuffle_partitions

_PLANE_KEYS = ["scene_id", "level", "face_no", "visible", "plane"]


def _project_to_face_plane(boxes: DataFrame) -> DataFrame:
    """Project each face with positive area to a rectangle (``u_min`` to ``v_max``) in its ``plane``."""
    bound_exprs = [
        f"{fx.switch_on_face(lambda face_no: f'{fx.in_plane_axes(face_no)[axis_index]}_{bound}')} AS {uv_axis}_{bound}"
        for axis_index, uv_axis in enumerate("uv")
        for bound in ("min", "max")
    ]
    faces = explode_faces(boxes).filter(f"{fx.has_corners()} AND {fx.area()} > 0")
    plane_expr = fx.switch_on_face(lambda face_no: fx.face_plane(face_no)[1])
    return faces.selectExpr(
        "scene_id",
        "face_no",
        f"{fx.in_mask('seen')} AS visible",
        f"{plane_expr} AS plane",
        *bound_exprs,
    )


def _flat_box_columns() -> list[str]:
    """Return select expressions that convert an in-plane rectangle back to ``x_min`` to ``z_max`` coordinates."""

    def get_source_column(face_no: int, axis: str, bound: str) -> str:
        axis_to_uv = dict(zip(fx.in_plane_axes(face_no), "uv"))
        return f"{axis_to_uv[axis]}_{bound}" if axis in axis_to_uv else "plane"

    return [
        f"{fx.switch_on_face(lambda face_no: get_source_column(face_no, axis, bound))} AS {axis}_{bound}"
        for axis in AXES
        for bound in ("min", "max")
    ]


def _snap_faces_to_grids(boxes: DataFrame, grid_sizes: Sequence[float]) -> DataFrame:
    """Explode each face to one row per ``level``, snapped outward to that level's grid."""
    grid_literals = ", ".join(["double(NULL)", *map(literal, grid_sizes)])
    faces = _project_to_face_plane(boxes).selectExpr(
        "*", f"posexplode(array({grid_literals})) AS (level, grid)"
    )

    def snap_to_grid(round_fn: str, value: str) -> str:
        return f"coalesce({round_fn}({value} / grid) * grid, {value})"

    snapped_plane = fx.switch_on_face(
        lambda face_no: snap_to_grid(
            "ceil" if fx.face_plane(face_no)[1].endswith("max") else "floor", "plane"
        )
    )
    return faces.selectExpr(
        *_PLANE_KEYS[:-1],
        f"{snapped_plane} AS plane",
        *(
            f"{snap_to_grid('floor', f'least({uv_axis}_min, {uv_axis}_max)')} AS {uv_axis}_min"
            for uv_axis in "uv"
        ),
        *(
            f"{snap_to_grid('ceil', f'greatest({uv_axis}_min, {uv_axis}_max)')} AS {uv_axis}_max"
            for uv_axis in "uv"
        ),
    )


def _merge(rectangles: DataFrame) -> DataFrame:
    face_count_agg = "sum(source_faces) AS source_faces"
    deduplicated = aggregate(rectangles, rectangles.columns, "count(*) AS source_faces")
    strips = merge_intervals(
        deduplicated, [*_PLANE_KEYS, "v_min", "v_max"], "u_min", "u_max", face_count_agg
    )
    return merge_intervals(
        strips, [*_PLANE_KEYS, "u_min", "u_max"], "v_min", "v_max", face_count_agg
    )


def simplify_faces(boxes: DataFrame, grid_sizes: Sequence[float]) -> DataFrame:
    """Merge adjacent faces with the same visibility into larger quads, once per level of detail.

    ``boxes`` must have a ``seen`` bitmask of visible faces. Level 0 is exact. Each higher level first
    snaps every face outward to its grid so that more faces align. Faces are then merged into strips,
    and strips with the same extent into quads.

    Each small scene is shuffled to a single task as boxes. Only large scenes are shuffled as faces.
    """
    boxes, box_count = checkpoint_with_aggregates(boxes, "count(*)")
    # Each box goes through three aggregations per level, each costing about as much as one view of that box.
    increase_shuffle_partitions(boxes, 3 * (1 + len(grid_sizes)) * box_count)
    max_boxes_per_task = HOT_GROUP_ROWS.of(boxes) // len(fx.FACE_NAMES)
    large_scenes = LookupTable(
        aggregate(boxes, ["scene_id"], "count(*) AS scene_size").filter(
            f"scene_size > {max_boxes_per_task}"
        )
    )
    small_scene_boxes = (
        large_scenes.onto(boxes, ["scene_id"], "left").filter("scene_size IS NULL")
        if large_scenes.rows
        else boxes
    )
    quads = _merge(
        _snap_faces_to_grids(
            repartition_by_keys(small_scene_boxes, "scene_id"), grid_sizes
        )
    )
    if large_scenes.rows:
        quads = quads.union(
            _merge(
                _snap_faces_to_grids(large_scenes.onto(boxes, ["scene_id"]), grid_sizes)
            )
        )
    return quads.selectExpr("*", *_flat_box_columns()).selectExpr(
        "scene_id",
        "level",
        f"{fx.face_name()} AS face",
        *fx.corner_select_exprs(),
        f"{material_of('visible')} AS material",
        "source_faces",
    )
