"""Sight checks: independent visibility queries, each with its own eye position and one target face."""

from pyspark.sql import DataFrame

from sightline.functions import faces as fx
from sightline.functions import sight
from sightline.functions.faces import AXES
from sightline.functions.numbers import filled, first_matching_label
from sightline.operators.box_index import BoxIndex
from sightline.operators.faces import (
    SRID,
    with_face_centroids,
    with_face_distances,
    measure_faces,
    measured_faces,
)
from sightline.operators.frames import aggregate, break_codegen_stage, union
from sightline.operators.skew import LookupTable

_TARGET_METRIC_COLUMNS = ("dx", "dy", "dz", "dist_sq", "steepness")

# A lattice of 64 sample points on the unit square: point i is at (i, 27 i mod 64), so that no two share a
# row or a column and straight shadow edges are measured to a resolution of 1/64.
_LATTICE_POINTS, _LATTICE_STRIDE = 64, 27


def with_targets(checks: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join each check to its target box, and add ``face_no`` and a validation ``status``."""
    joined = LookupTable(boxes, boxes.count()).onto(
        checks.filter("box_id IS NOT NULL"), ["box_id"], "left"
    )
    failure_reason = first_matching_label(
        {
            "no_box": "scene_id IS NULL",
            "no_face": "face_no IS NULL",
            "no_eye": f"NOT {filled(*AXES)}",
            "no_centre": f"NOT {fx.has_corners()}",
        }
    )
    return union([joined, checks.filter("box_id IS NULL")]).selectExpr(
        "*",
        f"{fx.face_number()} AS face_no",
        f"coalesce({failure_reason}, 'usable') AS status",
    )


def build_sight_lines(checks: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return each check's status and, if it is usable, the segment from its eye to the centre of its target face."""
    lines = with_face_distances(
        with_face_centroids(
            with_targets(checks, boxes).selectExpr("*", *fx.corner_select_exprs())
        )
    )
    output_exprs = {
        "scene_id": "scene_id",
        **{f"from_{axis}": axis for axis in AXES},
        **{f"to_{axis}": f"c{axis}" for axis in AXES},
        "length_2d": "distance_2d",
        "srid": SRID,
    }
    return lines.selectExpr(
        "check_id",
        "status",
        *(
            f"IF(status = 'usable', {expr}, NULL) AS {name}"
            for name, expr in output_exprs.items()
        ),
    )


def usable_checks(checks: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return the checks that have a valid sight line, with their target box and face metrics."""
    targets = (
        LookupTable(boxes, boxes.count())
        .onto(checks, ["box_id"])
        .selectExpr("*", f"{fx.face_number()} AS face_no")
    )
    return measure_faces(break_codegen_stage(targets.filter("face_no IS NOT NULL")))


def _build_probes(valid_checks: DataFrame) -> DataFrame:
    target_columns = (
        f"{column} AS target_{column}" for column in ("box_id", *_TARGET_METRIC_COLUMNS)
    )
    return valid_checks.selectExpr("check_id", "scene_id", *AXES, *target_columns)


def find_footprint_crossings(valid_checks: DataFrame, index: BoxIndex) -> DataFrame:
    """Join each check to every measured face whose footprint its sight line intersects."""
    intersects_bounds = sight.intersects_rectangle(
        sight.segment_against_bounds("x", "target_dx"),
        sight.segment_against_bounds("y", "target_dy"),
    )
    faces = measured_faces(
        index.search(_build_probes(valid_checks), "check_id", intersects_bounds)
    )
    return faces.filter(sight.intersects_footprint("", "target_"))


def _find_horizon_blockers(valid_checks: DataFrame, index: BoxIndex) -> DataFrame:
    """Return at least one row for each check hidden under the horizon rule, and none for other checks.

    The rule considers the whole disc within the target's distance. The search only descends into tiles
    that could contain the disc's steepest face, so a distant eye does not scan its whole scene.
    """
    min_dist_sq = sight.min_distance_sq("xy")
    max_dist_sq = sight.max_distance_sq("xy")
    steepness_upper = sight.steepness(
        "(z_hi - z)",
        f"IF(z_hi > z, {min_dist_sq}, least({max_dist_sq}, target_dist_sq))",
    )
    steepness_lower = sight.steepness(
        "(roof - z)", f"IF(roof > z, {max_dist_sq}, {min_dist_sq})"
    )
    boxes = index.search_least(
        _build_probes(valid_checks),
        "check_id",
        touches=f"{min_dist_sq} < target_dist_sq AND {steepness_upper} > target_steepness",
        at_best=f"-{steepness_upper}",
        at_worst=f"IF({max_dist_sq} < target_dist_sq, -{steepness_lower}, NULL)",
    )
    faces = measured_faces(boxes.filter("box_id <> target_box_id"))
    return faces.filter("dist_sq < target_dist_sq AND steepness > target_steepness")


def with_hidden_flags(valid_checks: DataFrame, index: BoxIndex) -> DataFrame:
    """Add ``horizon_hidden`` and ``los_hidden`` to usable checks."""
    los_flags = aggregate(
        find_footprint_crossings(valid_checks, index),
        ["check_id"],
        "bool_or(steepness > target_steepness AND dist_sq <= target_dist_sq) AS los_hidden",
    )
    horizon_flags = (
        _find_horizon_blockers(valid_checks, index)
        .selectExpr("check_id", "true AS horizon_hidden")
        .distinct()
    )
    flagged = valid_checks.join(los_flags, "check_id", "left").join(
        horizon_flags, "check_id", "left"
    )
    return flagged.na.fill(False, ["los_hidden", "horizon_hidden"])


def with_clear_height(valid_checks: DataFrame, index: BoxIndex) -> DataFrame:
    """Add ``clear_z``, the eye height above which the line-of-sight rule never hides the target.

    A nearer face stops blocking once the eye is above the line through the two centres. A higher face at the
    same distance always blocks, making the result null, unless both are directly overhead.
    """
    distance = "sqrt(dist_sq)"
    target_distance = "sqrt(target_dist_sq)"
    # Derive the difference between the distances from their squares, which are exact.
    distance_ratio = (
        f"{distance} * ({distance} + {target_distance}) / (target_dist_sq - dist_sq)"
    )
    required_rise = (
        "CASE WHEN target_dist_sq = 0 AND dist_sq = 0 AND dz > target_dz THEN dz"
        f" WHEN dist_sq < target_dist_sq AND steepness > target_steepness THEN dz + (dz - target_dz) * {distance_ratio} END"
    )
    clearances = aggregate(
        find_footprint_crossings(valid_checks, index),
        ["check_id"],
        f"max({required_rise}) AS rise",
        "bool_or(dist_sq = target_dist_sq AND dist_sq > 0 AND dz > target_dz) AS never_clear",
    )
    clear_z = "IF(never_clear, NULL, z + greatest(rise, 0D)) AS clear_z"
    return valid_checks.join(clearances, "check_id", "left").selectExpr(
        *valid_checks.columns, clear_z
    )


def with_area_fraction(valid_checks: DataFrame, solid_index: BoxIndex) -> DataFrame:
    """Add ``facing`` and ``area_fraction``, the fraction of the face's sample points that are visible in full 3D.

    Each box between the eye and the face yields a 64-bit mask of the points it occludes, and each check's
    masks are combined with a bitwise OR aggregate.
    """
    with_facing = valid_checks.selectExpr(
        "*", f"coalesce(nanvl({fx.signed_plane_distance()}, NULL) > 0, false) AS facing"
    )
    probes = with_facing.filter("facing").selectExpr(
        "check_id",
        "scene_id",
        *AXES,
        *(
            f"least({fx.corner_coordinate(1, a)}, {fx.corner_coordinate(3, a)}) - {a} AS from_{a}"
            for a in AXES
        ),
        *(
            f"greatest({fx.corner_coordinate(1, a)}, {fx.corner_coordinate(3, a)}) - {a} AS to_{a}"
            for a in AXES
        ),
    )
    may_occlude = sight.occludes_any_part(
        [(f"from_{a}", *sight.segment_against_bounds(a, f"to_{a}")) for a in AXES]
    )
    points = solid_index.search(probes, "check_id", may_occlude).selectExpr(
        "*", f"explode(sequence(0, {_LATTICE_POINTS - 1})) AS point_no"
    )
    rays = points.selectExpr(
        "*",
        f"(point_no + 0.5D) / {_LATTICE_POINTS} AS across",
        f"(point_no * {_LATTICE_STRIDE} % {_LATTICE_POINTS} + 0.5D) / {_LATTICE_POINTS} AS up",
        "from_x + (to_x - from_x) * across AS dx",
        "from_y + (to_y - from_y) * IF(from_x = to_x, across, up) AS dy",
        "from_z + (to_z - from_z) * up AS dz",
    )
    is_blocked = sight.intersects_box_interior(
        *(sight.segment_against_bounds(axis, f"d{axis}") for axis in AXES)
    )
    occlusion_masks = aggregate(
        rays,
        ["check_id"],
        f"bit_or(shiftleft(bigint({is_blocked}), point_no)) AS shaded",
    )
    fraction_expr = f"IF(facing, 1 - bit_count(coalesce(shaded, 0L)) / {_LATTICE_POINTS}, 0D) AS area_fraction"
    return with_facing.join(occlusion_masks, "check_id", "left").selectExpr(
        *with_facing.columns, fraction_expr
    )
