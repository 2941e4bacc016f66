"""Brute-force reference implementation of the visibility geometry for small inputs, using exact fractions."""

from fractions import Fraction

import numpy as np

from sightline.functions.faces import FACE_NAMES
from tests.tables import get_face_corners


class ExactFace:
    """A box face with exact offsets, distance and elevation relative to a viewpoint."""

    def __init__(self, box_id: int, box: tuple, face_name: str, viewpoint: tuple):
        self.box_id, self.name = box_id, face_name
        corners = get_face_corners(box, face_name)
        self.offsets = [
            [Fraction(v) - Fraction(viewpoint[axis]) for v in corners[axis::3]]
            for axis in range(3)
        ]
        dx, dy, dz = self.centre = [sum(values) / 4 for values in self.offsets]
        self.distance_sq = dx * dx + dy * dy
        self.sine_sq = dz * abs(dz) / (self.distance_sq + dz * dz) if dz else 0

    def overtops(self, target: "ExactFace") -> bool:
        return (
            self.box_id != target.box_id
            and self.distance_sq < target.distance_sq
            and self.sine_sq > target.sine_sq
        )

    def hides(self, target: "ExactFace") -> bool:
        return (
            self.distance_sq <= target.distance_sq
            and self.sine_sq > target.sine_sq
            and self.is_before(target)
        )

    def is_before(self, target: "ExactFace") -> bool:
        t_enter, t_exit = Fraction(0), Fraction(1)
        for direction, values in zip(target.centre[:2], self.offsets):
            if direction:
                t_enter = max(t_enter, min(v / direction for v in values))
                t_exit = min(t_exit, max(v / direction for v in values))
            elif not min(values) <= 0 <= max(values):
                return False
        return t_enter <= t_exit


def is_near_tie(
    boxes: dict[int, tuple], viewpoint: tuple, box_id: int, face_name: str
) -> bool:
    """Return whether rounding error could change this face's visibility.

    That is the case when another face nearly, but not exactly, matches its distance or elevation,
    or has a corner almost on its line of sight.
    """
    target = ExactFace(box_id, boxes[box_id], face_name, viewpoint)
    differences = []
    for other in (
        ExactFace(other_id, box, face, viewpoint)
        for other_id, box in boxes.items()
        for face in FACE_NAMES
    ):
        differences += [
            other.distance_sq - target.distance_sq,
            other.sine_sq - target.sine_sq,
        ]
        differences += [
            x * target.centre[1] - y * target.centre[0]
            for x, y in zip(*other.offsets[:2])
        ]
        differences += [
            offset - target.centre[axis]
            for axis in (0, 1)
            for offset in other.offsets[axis]
        ]
    return any(0 < abs(difference) < 1e-14 for difference in differences)


def compute_hidden_flags(
    boxes: dict[int, tuple], viewpoint: tuple
) -> dict[tuple[int, str], tuple[bool, bool]]:
    """Map each (box ID, face name) to its hidden flags under the horizon rule and the line-of-sight rule."""
    faces = [
        ExactFace(box_id, box, name, viewpoint)
        for box_id, box in boxes.items()
        for name in FACE_NAMES
    ]
    return {
        (face.box_id, face.name): (
            any(other.overtops(face) for other in faces),
            any(other.hides(face) for other in faces),
        )
        for face in faces
    }


def has_line_of_sight(
    points: np.ndarray, viewpoint: tuple, boxes: list[tuple]
) -> np.ndarray:
    """Return whether the segment from the viewpoint to each point misses every box. Assumes general position."""
    directions = (points - viewpoint)[:, None, :]
    bounds = np.array(boxes, float) - np.tile(viewpoint, 2)
    with np.errstate(divide="ignore", invalid="ignore"):
        t_slabs = np.stack([bounds[:, :3] / directions, bounds[:, 3:] / directions])
    t_enter = t_slabs.min(axis=0).max(axis=2).clip(min=0)
    t_exit = t_slabs.max(axis=0).min(axis=2).clip(max=1)
    return ~(t_enter < t_exit - 1e-12).any(axis=1)


def estimate_visible_fraction(
    box: tuple, face: str, viewpoint: tuple, boxes: list[tuple], grid_size: int = 30
) -> float:
    """Estimate the visible fraction of a face by casting a ray to one random point in each grid cell."""
    first, second, _, fourth = np.array(get_face_corners(box, face), float).reshape(
        4, 3
    )
    cells = np.indices((grid_size, grid_size)).reshape(2, -1).T
    uv_samples = (cells + np.random.default_rng(0).random(cells.shape)) / grid_size
    return float(
        has_line_of_sight(
            first + uv_samples @ np.array([second - first, fourth - first]),
            viewpoint,
            boxes,
        ).mean()
    )
