"""SQL expressions for sight line geometry. The eye is the origin and the line ends at ``(dx, dy, dz)``.

Visibility predicates avoid roots and trigonometric functions, and the intersection tests avoid
division. This preserves exact ties in the input, which are common for grid-aligned boxes.
"""

from itertools import combinations, permutations

from sightline.functions.numbers import INFINITY

# A sight line's endpoint on one axis, followed by an obstacle's lower and upper bounds on that axis.
AxisSegment = tuple[str, str, str]
# The equivalent for all sight lines to a rectangle: its lower and upper bounds, then the obstacle's.
AxisSpan = tuple[str, str, str, str]


def steepness(rise: str, dist_sq: str) -> str:
    """Compute the signed squared slope, which sorts faces in the same order as elevation angle.

    Unlike ``atan2``, it yields exactly the same value for (1, 1, -1) and (3, 3, -3).
    """
    vertical_steepness = f"IF({rise} = 0, 0D, {rise} * {INFINITY})"
    return (
        f"coalesce(try_divide({rise} * abs({rise}), {dist_sq}), {vertical_steepness})"
    )


def steepness_to_angle(steepness_expr: str) -> str:
    """Convert a steepness to an elevation angle in radians."""
    return f"atan(sign({steepness_expr}) * sqrt(abs({steepness_expr})))"


def _straddles_line(first: AxisSegment, second: AxisSegment, less_op: str) -> str:
    """Test whether a rectangle has corners on both sides of the infinite line, in one plane."""
    (da, a_low, a_high), (db, b_low, b_high) = first, second
    da_products = f"{da} * {b_low}, {da} * {b_high}"
    db_products = f"{db} * {a_low}, {db} * {a_high}"
    return f"least({da_products}) {less_op} greatest({db_products}) AND least({db_products}) {less_op} greatest({da_products})"


def _overlaps_on_axis(segment: AxisSegment, less_op: str) -> str:
    end, low, high = segment
    return f"least(0D, {end}) {less_op} {high} AND {low} {less_op} greatest(0D, {end})"


def intersects_rectangle(x: AxisSegment, y: AxisSegment) -> str:
    """Test whether the sight line intersects a filled rectangle in the xy plane. Either may degenerate to a point."""
    conditions = [
        _straddles_line(x, y, "<="),
        _overlaps_on_axis(x, "<="),
        _overlaps_on_axis(y, "<="),
    ]
    return "(" + " AND ".join(conditions) + ")"


def intersects_rectangle_interior(x: AxisSegment, y: AxisSegment) -> str:
    """Test whether any point of the sight line is strictly inside a rectangle in the xy plane."""
    is_vertical = f"{x[0]} = 0 AND {y[0]} = 0"
    return f"({_overlaps_on_axis(x, '<')} AND {_overlaps_on_axis(y, '<')} AND ({_straddles_line(x, y, '<')} OR {is_vertical}))"


def intersects_box_interior(x: AxisSegment, y: AxisSegment, z: AxisSegment) -> str:
    """Test whether any point of the sight line is strictly inside a box. Touching the boundary does not count."""
    conditions = [_overlaps_on_axis(segment, "<") for segment in (z, x, y)]
    for first, second in combinations((x, y, z), 2):
        is_normal_to_plane = f"{first[0]} = 0 AND {second[0]} = 0"
        conditions.append(
            f"({_straddles_line(first, second, '<')} OR {is_normal_to_plane})"
        )
    return "(" + " AND ".join(conditions) + ")"


def may_intersect(spans: list[AxisSpan]) -> str:
    """Conservatively test whether a sight line to any point within bounds touches an obstacle, on the given axes.

    Evaluates the same products as the exact tests at their extremes, so rounding cannot cause false negatives.
    """

    def join_products(target_span: AxisSpan, obstacle_span: AxisSpan) -> str:
        return ", ".join(
            f"{end} * {bound}" for end in target_span[:2] for bound in obstacle_span[2:]
        )

    conditions = [
        f"least(0D, {start}) <= {high} AND {low} <= greatest(0D, {end})"
        for start, end, low, high in spans
    ]
    conditions += [
        f"least({join_products(a, b)}) <= greatest({join_products(b, a)})"
        for a, b in permutations(spans, 2)
    ]
    return "(" + " AND ".join(conditions) + ")"


def _overlap_constraints(spans: list[AxisSpan]) -> list[tuple[str, str]]:
    """Return ``(rate, limit)`` pairs that constrain the overlap of a rectangle and a box.

    The rectangle, scaled towards the eye by a factor t, overlaps the box if ``t * rate < limit`` for every pair.
    """
    return [
        pair
        for start, end, low, high in spans
        for pair in ((start, high), (f"(-{end})", f"(-{low})"))
    ]


def overlaps_sight_bounds(spans: list[AxisSpan]) -> str:
    """Test whether a box overlaps the bounding box of the eye and a rectangle, as a cheap prefilter."""
    return " AND ".join(
        f"({rate} < {limit} OR 0 < {limit})"
        for rate, limit in _overlap_constraints(spans)
    )


def occludes_any_part(spans: list[AxisSpan]) -> str:
    """Test whether a box blocks the sight line to at least one point of a rectangle."""
    lower_bounds = ", ".join(
        f"IF({rate} < 0, {limit} / {rate}, 0D)"
        for rate, limit in _overlap_constraints(spans)
    )
    upper_bounds = ", ".join(
        f"IF({rate} > 0, {limit} / {rate}, 1D)"
        for rate, limit in _overlap_constraints(spans)
    )
    return f"({overlaps_sight_bounds(spans)} AND greatest({lower_bounds}) < least({upper_bounds}))"


def occludes_fully(spans: list[AxisSpan]) -> str:
    """Test whether the rectangle, scaled towards the eye, fits inside a box and is therefore fully occluded."""
    return occludes_any_part(
        [(end, start, low, high) for start, end, low, high in spans]
    )


def intersects_footprint(blocker_prefix: str, target_prefix: str) -> str:
    """Test whether the sight line to one measured face intersects the footprint of another.

    The arguments are the column prefixes of the two faces, such as ``"blocker_"`` and ``""``.
    """
    return intersects_rectangle(
        (f"{target_prefix}dx", f"{blocker_prefix}west", f"{blocker_prefix}east"),
        (f"{target_prefix}dy", f"{blocker_prefix}south", f"{blocker_prefix}north"),
    )


def hides(blocker_prefix: str, target_prefix: str) -> str:
    """Apply the line-of-sight rule: the blocker is steeper, no farther, and its footprint intersects the sight line."""
    return (
        f"({blocker_prefix}steepness > {target_prefix}steepness AND {blocker_prefix}dist_sq <= {target_prefix}dist_sq"
        f" AND {intersects_footprint(blocker_prefix, target_prefix)})"
    )


def segment_against_bounds(axis: str, end: str) -> AxisSegment:
    """Build the ``AxisSegment`` for a sight line from ``x, y, z`` and the bounds ``x_lo`` to ``z_hi``."""
    return end, f"({axis}_lo - {axis})", f"({axis}_hi - {axis})"


def _sum_of_squares(lengths: list[str]) -> str:
    return "(" + " + ".join(f"{length} * {length}" for length in lengths) + ")"


def min_distance_sq(axes: str) -> str:
    """Compute the squared distance from the eye to the nearest point within bounds, along the given axes."""
    return _sum_of_squares([f"greatest({a}_lo - {a}, {a} - {a}_hi, 0D)" for a in axes])


def max_distance_sq(axes: str) -> str:
    """Compute the squared distance from the eye to the farthest point within bounds, along the given axes."""
    return _sum_of_squares([f"greatest({a} - {a}_lo, {a}_hi - {a})" for a in axes])
