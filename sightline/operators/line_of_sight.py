"""Line-of-sight visibility.

A target face is hidden if another face, of any box, has a steeper centre at no greater ground
distance, and a footprint that intersects the sight line to the target's centre.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sightline.functions.sight import hides, may_intersect, intersects_rectangle
from sightline.operators.crowds import CellRule, JoinInputs, Sectors
from sightline.operators.faces import measured_faces
from sightline.operators.frames import union
from sightline.operators.sectors import (
    explode_boxes_to_sectors,
    filter_to_center_sector,
    center_sector,
    get_pairs_with_sectors,
)
from sightline.operators.skew import join_group_attributes
from sightline.operators.slots import as_blockers, join_blockers
from sightline.operators.views import Views

BLOCKER_METRICS = ("dist_sq", "steepness", "west", "east", "south", "north")
BLOCKER_HIDES_TARGET = hides("blocker_", "")
IS_EXPOSED = "NOT under_top"

_CELL_BOUND_AGGREGATES = [
    "sum(copies) AS cell_faces",
    *(
        f"{bound}({name}) AS cell_{bound}_{name}"
        for name in ("dx", "dy", "dist_sq", "steepness")
        for bound in ("min", "max")
    ),
]
_MAY_HIDE_CELL = (
    "steepness > cell_min_steepness AND dist_sq <= cell_max_dist_sq AND "
    + may_intersect(
        [
            ("cell_min_dx", "cell_max_dx", "west", "east"),
            ("cell_min_dy", "cell_max_dy", "south", "north"),
        ]
    )
)
# A footprint's shadow is convex, so it contains a cell if it contains all of the cell's corners.
HIDES_CELL = (
    "steepness > cell_max_steepness AND dist_sq <= cell_min_dist_sq AND "
    + " AND ".join(
        intersects_rectangle(
            (f"cell_{x_bound}_dx", "west", "east"),
            (f"cell_{y_bound}_dy", "south", "north"),
        )
        for x_bound in ("min", "max")
        for y_bound in ("min", "max")
    )
)


def build_face_cell_rule(walls: str | None = "true") -> CellRule:
    """Build the rule for partitioning the measured faces of a dense sector into cells."""
    return CellRule(
        ["dz", "dist_sq"],
        _CELL_BOUND_AGGREGATES,
        _MAY_HIDE_CELL,
        walls and f"{walls} AND {HIDES_CELL}",
    )


def build_face_candidate_joins(
    sectors: Sectors,
    targets: str,
    blockers: str = IS_EXPOSED,
    walls: str | None = "true",
) -> list[JoinInputs]:
    """Build the join inputs that pair measured faces matching ``targets`` with candidate occluders matching ``blockers``.

    A blocker may be pruned if it is behind two different boxes that hide the target and match ``walls``.
    """
    return sectors.meetings(
        lambda boxes: filter_to_center_sector(measured_faces(boxes).filter(targets)),
        lambda boxes: measured_faces(boxes).filter(blockers),
        build_face_cell_rule(walls),
    )


def prepare_blocker_faces(
    faces: DataFrame, keys: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Project measured faces into the right side of ``join_blockers`` for the ``BLOCKER_HIDES_TARGET`` condition."""
    return as_blockers(
        faces,
        keys,
        **{name: name for name in (*BLOCKER_METRICS, *extra_cols) if name not in keys},
    )


def unhidden(targets: DataFrame, blockers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the targets that are not hidden by any blocker with the same join keys."""
    return join_blockers(
        targets,
        prepare_blocker_faces(blockers, keys),
        keys,
        BLOCKER_HIDES_TARGET,
        "left_anti",
    )


def find_unoccluded_in_sectors(
    sectors: Sectors, face_filter: str = IS_EXPOSED, targets: str = "true"
) -> DataFrame:
    """Return the faces matching both ``face_filter`` and ``targets`` that no other face matching ``face_filter`` hides."""
    return union(
        unhidden(*join_inputs)
        for join_inputs in build_face_candidate_joins(
            sectors, f"({face_filter}) AND ({targets})", face_filter
        )
    )


def find_unoccluded_quads(targets: DataFrame, footprints: Sectors) -> DataFrame:
    """Return the measured quads, each with its ``sector``, that are not hidden by any of the measured ``footprints``."""
    return union(
        unhidden(*join_inputs)
        for join_inputs in footprints.meetings(
            targets, lambda quads: quads, build_face_cell_rule()
        )
    )


def find_unoccluded_faces(
    views: Views, target_filter: str, is_sparse: str
) -> DataFrame:
    """Return the faces matching ``target_filter`` that are not hidden by any face.

    In views matching ``is_sparse``, sectors with no target face are pruned before the shuffle.
    This optimization does not affect the result.
    """
    pairs = get_pairs_with_sectors(views)
    sector_keys = [*views.key, "sector"]
    target_faces = measured_faces(pairs.filter(is_sparse)).filter(
        f"{IS_EXPOSED} AND ({target_filter})"
    )
    target_sectors = target_faces.selectExpr(
        *views.key, f"{center_sector(target_faces)} AS sector", "true AS wanted"
    ).distinct()
    sector_boxes = join_group_attributes(
        explode_boxes_to_sectors(pairs), target_sectors, sector_keys, "left"
    ).filter(f"wanted OR NOT ({is_sparse})")
    return find_unoccluded_in_sectors(
        Sectors.of_copies(views, sector_boxes), targets=target_filter
    )
