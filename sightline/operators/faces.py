"""Explode boxes into faces and compute face metrics relative to an eye position.

Boxes have ``box_id`` and ``x_min`` to ``z_max``; an eye position is ``x, y, z``. Coordinates are finite or
null. Every function here is a row-wise transformation that preserves its input columns.
"""

import math
from functools import partial

from pyspark.sql import DataFrame

from sightline.functions import faces as fx
from sightline.functions.faces import (
    AXES,
    BOTTOM,
    BOX_COORDINATES,
    CORNER_COLUMNS,
    FACE_NUMBERS,
    TOP,
)
from sightline.functions.numbers import filled, literal
from sightline.functions.sight import steepness, intersects_rectangle
from sightline.operators.frames import filter_without_pushdown, break_codegen_stage

# Spatial reference ID attached to stored geometry. All calculations are planar regardless.
SRID = 4326

Position = tuple[float, float, float]


def explode_faces(boxes: DataFrame) -> DataFrame:
    """Explode each box into six rows, one per ``face_no``."""
    return boxes.selectExpr("*", "explode(array(0, 1, 2, 3, 4, 5)) AS face_no")


def explode_faces_with_corners(boxes: DataFrame) -> DataFrame:
    """Explode each box into six rows, adding the ``face`` name and corner columns ``x1`` to ``z4``."""
    return explode_faces(boxes).selectExpr(
        "*", f"{fx.face_name()} AS face", *fx.corner_select_exprs()
    )


def solid_boxes(boxes: DataFrame) -> DataFrame:
    """Return the boxes with non-zero volume."""
    return boxes.filter(fx.is_solid())


def filter_located_eyes(eyes: DataFrame) -> DataFrame:
    """Return the eye positions whose three coordinates are all non-null."""
    return eyes.filter(filled(*AXES))


def with_viewer(df: DataFrame, position: Position) -> DataFrame:
    """Add a constant eye position ``x, y, z`` to every row."""
    return df.selectExpr(
        "*", *(f"{literal(v)} AS {a}" for a, v in zip(AXES, position, strict=True))
    )


def point(x: str, y: str, z: str) -> str:
    """Return a struct expression for a 3D point."""
    return f"named_struct('x', {x}, 'y', {y}, 'z', {z})"


def corner_points(*corner_numbers: int) -> str:
    """Return an array expression of the given face corners as points."""
    return (
        "array("
        + ", ".join(point(f"x{n}", f"y{n}", f"z{n}") for n in corner_numbers)
        + ")"
    )


def _mean_of_corners(axis: str) -> str:
    # Add opposite corners first so that floating-point rounding matches the box midpoint.
    return f"(({axis}1 + {axis}3) + ({axis}2 + {axis}4)) * 0.25D"


def with_face_centroids(faces: DataFrame) -> DataFrame:
    """Add ``cx, cy, cz``, the mean of the corners. All three are null if any corner value is null."""
    is_complete = filled(*CORNER_COLUMNS)
    return faces.selectExpr(
        "*", *(f"IF({is_complete}, {_mean_of_corners(a)}, NULL) AS c{a}" for a in AXES)
    )


def with_face_distances(faces: DataFrame) -> DataFrame:
    """Add ``distance_2d``, the ground distance from the eye to the centroid; null if either is missing."""
    distance_expr = "sqrt((cx - x) * (cx - x) + (cy - y) * (cy - y))"
    return faces.selectExpr("*", f"IF(z IS NULL, NULL, {distance_expr}) AS distance_2d")


def with_face_angles(faces: DataFrame) -> DataFrame:
    """Add ``angle``, the elevation of the centroid in radians. Requires ``distance_2d``."""
    return faces.selectExpr("*", "atan2(cz - z, distance_2d) AS angle")


def with_face_footprints(faces: DataFrame) -> DataFrame:
    """Keep faces with non-null corners, adding their closed ``ring`` and its ground extent and ``shape``."""
    extent_exprs = [
        f"{pick}({a}1, {a}2, {a}3, {a}4) AS {a}_{suffix}"
        for a in "xy"
        for pick, suffix in (("least", "lo"), ("greatest", "hi"))
    ]
    return faces.filter(filled(*CORNER_COLUMNS)).selectExpr(
        "*",
        *extent_exprs,
        "elt(1 + int(x_lo < x_hi) + int(y_lo < y_hi), 'point', 'segment', 'rectangle') AS shape",
        f"{SRID} AS srid",
        f"{corner_points(1, 2, 3, 4, 1)} AS ring",
    )


def centre_offset(face_no: int, axis: str) -> str:
    """Return the name of the ``with_squared_distances`` column holding the eye-to-face-centre offset on ``axis``."""
    normal_axis, plane_column = fx.face_plane(face_no)
    return f"to_{plane_column}" if axis == normal_axis else f"to_{axis}_mid"


def with_squared_distances(pairs: DataFrame) -> DataFrame:
    """Add each face's squared ground distance ``dist_sq_<n>`` to (box, eye) pairs."""
    bound_offset_exprs = [
        f"{name} - {name[0]} AS to_{name}" for name in BOX_COORDINATES
    ]
    midpoint_offset_exprs = [
        f"({axis}_min + {axis}_max) * 0.5D - {axis} AS to_{axis}_mid" for axis in AXES
    ]
    dist_sq_exprs = [
        " + ".join(
            f"{centre_offset(face_no, axis)} * {centre_offset(face_no, axis)}"
            for axis in "xy"
        )
        + f" AS dist_sq_{face_no}"
        for face_no in FACE_NUMBERS
    ]
    return pairs.selectExpr(
        "*", *bound_offset_exprs, *midpoint_offset_exprs, *dist_sq_exprs
    )


def with_all_face_metrics(pairs: DataFrame) -> DataFrame:
    """Precompute ``with_squared_distances`` and each ``steepness_<n>``, so face rows only select their values."""
    # Replacing null with NaN makes the columns non-nullable, so downstream joins need no null checks.
    distances = with_squared_distances(
        pairs.na.fill(math.nan, [*BOX_COORDINATES, *AXES])
    )
    under_top_mask = " + ".join(
        f"IF(dist_sq_{face_no} >= dist_sq_{TOP} AND steepness_{face_no} < steepness_{TOP}, {1 << face_no}, 0)"
        for face_no in FACE_NUMBERS
        if face_no != TOP
    )
    return distances.selectExpr(
        "*",
        *(
            f"{steepness(centre_offset(face_no, 'z'), f'dist_sq_{face_no}')} AS steepness_{face_no}"
            for face_no in FACE_NUMBERS
        ),
        f"IF(isnan(dist_sq_{TOP} + to_z_max), 0, {under_top_mask}) AS faces_under_top",
    )


def _offset_bound(face_no: int, axis: str, pick: str) -> str:
    """Return an expression for the least or greatest offset from the eye to the given face on ``axis``."""
    return (
        f"{pick}(to_{axis}_min, to_{axis}_max)"
        if axis in fx.in_plane_axes(face_no)
        else centre_offset(face_no, axis)
    )


def _centre_offset_exprs() -> list[str]:
    return [
        f"{fx.switch_on_face(partial(centre_offset, axis=axis))} AS d{axis}"
        for axis in AXES
    ]


def _footprint_exprs() -> list[str]:
    bounds = (
        ("x", "least", "west"),
        ("x", "greatest", "east"),
        ("y", "least", "south"),
        ("y", "greatest", "north"),
    )
    return [
        f"{fx.switch_on_face(partial(_offset_bound, axis=axis, pick=pick))} AS {name}"
        for axis, pick, name in bounds
    ]


def _select_face_metrics(faces: DataFrame, passthrough_columns: list[str]) -> DataFrame:
    return faces.selectExpr(
        *passthrough_columns,
        *_centre_offset_exprs(),
        f"{fx.switch_on_face('dist_sq_{}'.format)} AS dist_sq",
        f"{fx.switch_on_face('steepness_{}'.format)} AS steepness",
        *_footprint_exprs(),
        f"{fx.in_mask('faces_under_top')} AS under_top",
    )


def measured_faces(pairs: DataFrame) -> DataFrame:
    """Explode (box, eye) pairs into their measurable faces, with the metrics used by the visibility rules.

    The metrics are the offset ``dx, dy, dz`` to the face centre, its squared ground distance ``dist_sq``, its
    ``steepness``, and the footprint ``west, east, south, north`` relative to the eye.

    ``under_top`` flags faces that are at least as far as their box's top face and less steep, which is more
    than half of all faces. The top occludes them by line of sight, and under either rule occludes everything
    they would, so most queries can filter them out before any sort or join.
    """
    faces = _select_face_metrics(
        explode_faces(with_all_face_metrics(pairs)), [*pairs.columns, "face_no"]
    )
    return faces.filter("NOT isnan(dx + dy + dz)")


def measure_faces(faces: DataFrame) -> DataFrame:
    """Compute the ``measured_faces`` metrics for rows that already have a ``face_no``."""
    return _select_face_metrics(
        with_all_face_metrics(faces.filter(fx.has_face_and_eye_coordinates())),
        faces.columns,
    )


def with_offsets_and_footprints(faces: DataFrame) -> DataFrame:
    """Recompute the offset and footprint columns of ``measured_faces`` rows from their box and eye coordinates."""
    return with_squared_distances(faces).selectExpr(
        *faces.columns, *_centre_offset_exprs(), *_footprint_exprs()
    )


def filter_self_occluded_faces(faces: DataFrame, columns: list[str]) -> DataFrame:
    """Drop ``measured_faces`` rows that a face of the same box occludes by line of sight, and select ``columns``."""

    def occluded_by(face_no: int) -> str:
        is_measurable = (
            f"NOT isnan({' + '.join(centre_offset(face_no, axis) for axis in AXES)})"
        )
        conditions = [
            f"steepness_{face_no} > steepness",
            f"dist_sq_{face_no} <= dist_sq",
            is_measurable,
        ]
        # A horizontal face's footprint contains all six face centres, so it needs no intersection test.
        if face_no not in (TOP, BOTTOM):
            conditions.append(
                intersects_rectangle(
                    *(
                        (
                            f"d{a}",
                            _offset_bound(face_no, a, "least"),
                            _offset_bound(face_no, a, "greatest"),
                        )
                        for a in "xy"
                    )
                )
            )
        return " AND ".join(conditions)

    return filter_without_pushdown(
        break_codegen_stage(with_all_face_metrics(faces)),
        f"NOT ({' OR '.join(map(occluded_by, FACE_NUMBERS))})",
        columns,
    )


def measure_quads(quads: DataFrame) -> DataFrame:
    """Compute face metrics for standalone quads of any shape. Corner and eye coordinates must be non-null."""
    return quads.na.fill(math.nan, [*CORNER_COLUMNS, *AXES]).selectExpr(
        "*",
        *(f"{_mean_of_corners(axis)} - {axis} AS d{axis}" for axis in AXES),
        "dx * dx + dy * dy AS dist_sq",
        f"{steepness('dz', 'dist_sq')} AS steepness",
        "least(x1, x2, x3, x4) - x AS west",
        "greatest(x1, x2, x3, x4) - x AS east",
        "least(y1, y2, y3, y4) - y AS south",
        "greatest(y1, y2, y3, y4) - y AS north",
    )
