"""Reference implementation that clips a rectangle against the shadows of a few boxes, one vertex at a time.

The viewpoint is the origin. The u and v axes are parallel to the rectangle's plane and w is normal to it.
Both the rectangle and the boxes are given as ``u_low, u_high, v_low, v_high, w_low, w_high``.
"""

from collections.abc import Iterable, Iterator, Sequence

Polygon = list[tuple[float, float]]
HalfPlane = tuple[float, float, float]

# Treat a vertex this close to a clipping line as lying on it, so rounding errors do not create slivers.
_ON_LINE_TOLERANCE = 1e-9


def compute_shadow(plane: float, box: Sequence[float]) -> list[HalfPlane]:
    """Return the shadow of a box on the plane ``w = plane`` as half-planes ``a u + b v + c > 0``.

    A point is in shadow if the box, scaled about the viewpoint by some factor s, contains it. This gives
    six constraints of the form ``s_coeff * s < a u + b v + c``. Pairing upper with lower bounds
    eliminates s (Fourier-Motzkin elimination).
    """
    u_low, u_high, v_low, v_high, w_low, w_high = box
    t_enter, t_exit = sorted((w_low / plane, w_high / plane))
    constraints = [(max(t_enter, 0.0), 0, 0, 1), (-min(t_exit, 1.0), 0, 0, -1)]
    constraints += [
        (u_low, 1, 0, 0),
        (-u_high, -1, 0, 0),
        (v_low, 0, 1, 0),
        (-v_high, 0, -1, 0),
    ]
    half_planes = [(a, b, c) for s_coeff, a, b, c in constraints if s_coeff == 0]
    half_planes += [
        (
            upper_coeff * a - lower_coeff * upper_a,
            upper_coeff * b - lower_coeff * upper_b,
            upper_coeff * c - lower_coeff * upper_c,
        )
        for upper_coeff, upper_a, upper_b, upper_c in constraints
        if upper_coeff > 0
        for lower_coeff, a, b, c in constraints
        if lower_coeff < 0
    ]
    return [
        (a / norm, b / norm, c / norm)
        for a, b, c in half_planes
        if (norm := abs(a) + abs(b))
    ]


def clip_polygon(
    polygon: Polygon, half_planes: list[HalfPlane]
) -> tuple[Polygon | None, list[Polygon]]:
    """Split a convex polygon into the part inside all half-planes (or None) and the convex parts outside."""
    inside, outside = polygon, []
    for a, b, c in half_planes:
        signed_distances = [a * u + b * v + c for u, v in inside]
        if max(signed_distances) <= _ON_LINE_TOLERANCE:
            return None, [polygon]
        if min(signed_distances) >= -_ON_LINE_TOLERANCE:
            continue
        inside_vertices, outside_vertices = [], []
        (prev_u, prev_v), prev_distance = inside[-1], signed_distances[-1]
        for (u, v), distance in zip(inside, signed_distances):
            if (
                distance * prev_distance < 0
                and min(abs(distance), abs(prev_distance)) > _ON_LINE_TOLERANCE
            ):
                t = prev_distance / (prev_distance - distance)
                intersection = (prev_u + (u - prev_u) * t, prev_v + (v - prev_v) * t)
                inside_vertices.append(intersection)
                outside_vertices.append(intersection)
            if distance >= -_ON_LINE_TOLERANCE:
                inside_vertices.append((u, v))
            if distance <= _ON_LINE_TOLERANCE:
                outside_vertices.append((u, v))
            prev_u, prev_v, prev_distance = u, v, distance
        inside = inside_vertices
        outside.append(outside_vertices)
    return inside, outside


def split_rectangle(
    rectangle: Sequence[float], boxes: Iterable[Sequence[float]]
) -> Iterator[tuple[bool, tuple]]:
    """Yield convex quads that tile the rectangle, as ``(visible, (u1, v1, ... u4, v4))``.

    A triangle repeats its last vertex. Stops consuming ``boxes`` once the rectangle is fully occluded.
    """
    u_low, u_high, v_low, v_high, plane, _ = rectangle
    full_polygon = [(u_low, v_low), (u_high, v_low), (u_high, v_high), (u_low, v_high)]
    visible_polygons, hidden_polygons = [full_polygon], []
    for box in boxes:
        # Most shadow edges lie outside the rectangle, so they can be skipped for all of its fragments.
        half_planes = [
            (a, b, c)
            for a, b, c in compute_shadow(plane, box)
            if a * (u_low if a > 0 else u_high) + b * (v_low if b > 0 else v_high) + c
            < 0
        ]
        clip_results = [
            clip_polygon(polygon, half_planes) for polygon in visible_polygons
        ]
        hidden_polygons += [inside for inside, _ in clip_results if inside]
        visible_polygons = [
            polygon for _, outside in clip_results for polygon in outside
        ]
        if not visible_polygons:
            hidden_polygons = [full_polygon]
            break
    for is_visible, polygons in ((True, visible_polygons), (False, hidden_polygons)):
        for first, *rest in polygons:
            rest.append(rest[-1])
            for second, third, fourth in zip(rest[::2], rest[1::2], rest[2::2]):
                yield is_visible, (*first, *second, *third, *fourth)
