"""Occlusion culling: discard most hidden faces without pairwise face tests.

A single near-to-far sweep of each sector tracks the steepest top face so far that spans the sector. A box behind
and below that face is fully occluded, and is dropped before being exploded into six faces.
"""

from pyspark.sql import DataFrame

from sightline.functions.faces import AXES, FACE_NUMBERS, TOP
from sightline.functions.numbers import literal
from sightline.operators.crowds import Sectors
from sightline.operators.faces import (
    centre_offset,
    with_all_face_metrics,
    measured_faces,
)
from sightline.operators.frames import PRECEDING_ROWS_FRAME, over_clause, union
from sightline.operators.line_of_sight import find_unoccluded_in_sectors
from sightline.operators.sectors import (
    partition_boxes_by_sector,
    filter_to_center_sector,
    center_sector,
    get_pairs_with_sectors,
)
from sightline.operators.views import Views
from sightline.scratch import checkpoint

_MAX_GROUND_DISTANCE_SQ = " + ".join(
    f"greatest(to_{a}_min * to_{a}_min, to_{a}_max * to_{a}_max)" for a in "xy"
)


def _with_sweep_columns(boxes: DataFrame) -> DataFrame:
    """Add the per-box distance and steepness columns used by the sweep."""
    return with_all_face_metrics(boxes).selectExpr(
        *boxes.columns,
        f"least({', '.join(map('dist_sq_{}'.format, FACE_NUMBERS))}) AS nearest",
        f"greatest({', '.join(map('steepness_{}'.format, FACE_NUMBERS))}) AS steepest",
        f"IF(fills_sector AND NOT isnan(dist_sq_{TOP} + to_z_max), steepness_{TOP}, NULL) AS screen",
        f"{_MAX_GROUND_DISTANCE_SQ} AS far_side",
    )


def _with_face_count(boxes: DataFrame) -> DataFrame:
    """Add ``faces``, the number of measurable faces that each box and its duplicates have in this sector."""

    def in_sector_flag(face_no: int) -> str:
        dx, dy, dz = (centre_offset(face_no, axis) for axis in AXES)
        return f"int(NOT isnan({dx} + {dy} + {dz}) AND {center_sector(boxes, dx, dy, f'dist_sq_{face_no}')} <=> sector)"

    face_count_expr = (
        f"({' + '.join(map(in_sector_flag, FACE_NUMBERS))}) * copies AS faces"
    )
    return with_all_face_metrics(boxes).selectExpr(*boxes.columns, face_count_expr)


def cull_hidden_faces(views: Views, recall: float) -> DataFrame:
    """Return all faces visible by line of sight, plus at most ``1 - recall`` of each view's hidden faces.

    A sector is done once the sweep has culled at least the fraction ``recall`` of its faces. Only the other sectors
    run the exact test, and only among their remaining boxes: anything a culled box hides, its occluder hides too.
    """
    boxes = partition_boxes_by_sector(get_pairs_with_sectors(views), views.key)
    sector_keys = ["slot", *views.key, "sector"]
    preceding_window = over_clause(sector_keys, "nearest, box_id", PRECEDING_ROWS_FRAME)
    swept = _with_sweep_columns(boxes).selectExpr(
        *boxes.columns,
        f"max(screen) {preceding_window} > steepest AND max_by(far_side, screen) {preceding_window} <= nearest AS is_screened",
    )
    # Count after the sweep to keep both generated methods small. ``break_codegen_stage`` would cost a second shuffle.
    remaining_count_expr = f"sum(IF(is_screened, 0, faces)) {over_clause(sector_keys)}"
    is_done = f"{remaining_count_expr} <= {literal(1 - recall)} * sum(faces) {over_clause(sector_keys)} AS is_done"
    counted = _with_face_count(swept).selectExpr("*", is_done)
    remaining = checkpoint(
        counted.filter("is_screened IS NOT TRUE").drop("slot", "is_screened", "faces")
    )
    unculled_faces = filter_to_center_sector(
        measured_faces(remaining.filter("is_done")).filter("NOT under_top")
    )
    unoccluded_faces = find_unoccluded_in_sectors(
        Sectors.of_copies(views, remaining.filter("NOT is_done"))
    )
    return views.thinned.restore(
        union(
            faces.select(*views.key, "box_id", "face_no")
            for faces in (unculled_faces, unoccluded_faces)
        )
    )
