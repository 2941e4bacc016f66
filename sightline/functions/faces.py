"""SQL expressions for the six faces of a box, based on its coordinates and a ``face_no`` column.

Faces are numbered alphabetically, so sorting by number also sorts by name. Any subset of a box's
faces fits in a six-bit mask.
"""

from sightline.functions.numbers import filled

# Corners 1 to 4 of each face. Each corner is encoded as xyz, with 0 for the box's min and 1 for its max.
FACE_CORNERS = {
    "front": ("010", "110", "111", "011"),
    "back": ("000", "100", "101", "001"),
    "left": ("000", "010", "011", "001"),
    "right": ("100", "110", "111", "101"),
    "top": ("001", "101", "111", "011"),
    "bottom": ("000", "100", "110", "010"),
}

AXES = ("x", "y", "z")
FACE_NAMES = tuple(sorted(FACE_CORNERS))
FACE_NUMBERS = range(len(FACE_NAMES))
TOP = FACE_NAMES.index("top")
BOTTOM = FACE_NAMES.index("bottom")
BOX_COORDINATES = tuple(f"{axis}_{bound}" for bound in ("min", "max") for axis in AXES)
CORNER_COLUMNS = tuple(
    f"{axis}{corner_no}" for corner_no in (1, 2, 3, 4) for axis in AXES
)

_NAME_ARRAY = "array(" + ", ".join(f"'{name}'" for name in FACE_NAMES) + ")"


def face_name(number: str = "face_no") -> str:
    """Map a face number to its name."""
    return f"get({_NAME_ARRAY}, {number})"


def face_number(name: str = "face") -> str:
    """Map a face name to its number, or to null if it does not exactly match one of the six names."""
    return f"int(nullif(array_position({_NAME_ARRAY}, {name}), 0)) - 1"


def in_mask(mask: str) -> str:
    """Test whether the face's bit is set in a bitmask. A null mask is treated as empty."""
    return f"(bit_get(coalesce({mask}, 0), face_no) = 1)"


def face_mask_agg() -> str:
    """Aggregate face numbers into a bitmask."""
    return "bit_or(shiftleft(1, face_no))"


def corner_source_column(face_no: int, corner_no: int, axis: str) -> str:
    """Return the name of the box column that holds the coordinate for the given face, corner and axis."""
    digit = FACE_CORNERS[FACE_NAMES[face_no]][corner_no - 1][AXES.index(axis)]
    return f"{axis}_max" if digit == "1" else f"{axis}_min"


def face_plane(face_no: int) -> tuple[str, str]:
    """Return the axis normal to the given face and the box column that defines its plane."""
    axis = next(
        a
        for a in AXES
        if corner_source_column(face_no, 1, a) == corner_source_column(face_no, 3, a)
    )
    return axis, corner_source_column(face_no, 1, axis)


def in_plane_axes(face_no: int) -> tuple[str, ...]:
    """Return the two axes parallel to the given face."""
    return tuple(axis for axis in AXES if axis != face_plane(face_no)[0])


def switch_on_face(build_expr) -> str:
    """Build a CASE expression on ``face_no`` by calling ``build_expr`` for each face number."""
    conditions_by_expr: dict[str, list[str]] = {}
    for face_no in FACE_NUMBERS:
        conditions_by_expr.setdefault(build_expr(face_no), []).append(
            f"face_no = {face_no}"
        )
    *when_exprs, else_expr = sorted(
        conditions_by_expr, key=lambda expr: len(conditions_by_expr[expr])
    )
    branches = " ".join(
        f"WHEN {' OR '.join(conditions_by_expr[expr])} THEN {expr}"
        for expr in when_exprs
    )
    return f"CASE {branches} ELSE {else_expr} END" if when_exprs else else_expr


def corner_coordinate(corner_no: int, axis: str) -> str:
    """Return a corner's coordinate on one axis. Corners 1 and 3 are opposite, so they span the face."""
    return switch_on_face(
        lambda face_no: corner_source_column(face_no, corner_no, axis)
    )


def corner_select_exprs() -> list[str]:
    """Return the select expressions for ``x1`` to ``z4``."""
    return [
        f"{corner_coordinate(int(column[1]), column[0])} AS {column}"
        for column in CORNER_COLUMNS
    ]


def has_corners() -> str:
    """Test whether all of the face's coordinates are non-null."""
    return filled(
        *(corner_coordinate(corner_no, axis) for corner_no in (1, 3) for axis in AXES)
    )


def has_face_and_eye_coordinates() -> str:
    """Test whether all coordinates of the face and of the eye at ``x, y, z`` are non-null."""
    return f"({has_corners()} AND {filled(*AXES)})"


def area() -> str:
    """Compute the face's area as the product of its two side lengths."""
    return switch_on_face(
        lambda face_no: " * ".join(
            f"abs({a}_max - {a}_min)" for a in in_plane_axes(face_no)
        )
    )


def _signed_distance_to_face(face_no: int) -> str:
    axis, plane = face_plane(face_no)
    return f"{axis} - {plane}" if plane.endswith("max") else f"{plane} - {axis}"


def signed_plane_distance() -> str:
    """Compute the signed distance from the face's plane to the eye at ``x, y, z``; negative on the inner side."""
    return switch_on_face(_signed_distance_to_face)


def facing_mask() -> str:
    """Build the bitmask of a box's faces with a positive ``signed_plane_distance``."""
    return " + ".join(
        f"IF({_signed_distance_to_face(face_no)} > 0, {1 << face_no}, 0)"
        for face_no in FACE_NUMBERS
    )


def is_solid() -> str:
    """Test whether the box has positive extent on every axis. Null if a coordinate is missing."""
    return "(" + " AND ".join(f"{axis}_min < {axis}_max" for axis in AXES) + ")"
