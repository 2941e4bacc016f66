"""Close-range visibility for the points of a moving viewer's track, and its sessionization over time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sightline.functions.faces import AXES, face_mask_agg
from sightline.functions.numbers import filled, first_matching_label, literal
from sightline.functions.sight import max_distance_sq, min_distance_sq
from sightline.operators.box_index import BoxIndex
from sightline.operators.crowds import Sectors
from sightline.operators.faces import measured_faces
from sightline.operators.frames import aggregate
from sightline.operators.intervals import merge_intervals
from sightline.operators.line_of_sight import IS_EXPOSED, find_unoccluded_in_sectors
from sightline.operators.numbering import with_row_number
from sightline.operators.sectors import explode_boxes_to_sectors
from sightline.scratch import checkpoint, checkpoint_with_aggregates
from sightline.settings import HOT_GROUP_ROWS, increase_shuffle_partitions

CLOSE_RANGE = 12.0
MAX_PAUSE_SECONDS = 60

# Rejection reason for a point with no timestamp or position; null for a valid point.
POINT_REJECTION_REASON = first_matching_label(
    {"no_time": "recorded_at IS NULL", "no_position": f"NOT {filled(*AXES)}"}
)

# At close range a typical box spans about a twelfth of the circle.
_CLOSE_RANGE_SECTORS = 12


def timed_points(points: DataFrame) -> DataFrame:
    """Return the points with a non-null timestamp and position."""
    return points.filter(filled("recorded_at", *AXES))


class NearbyFaces:
    """Visibility of the faces whose centre is within a horizontal ``max_distance`` of each point.

    A face can only be occluded by one that is no farther away, so out-of-range faces can be ignored.
    """

    def __init__(
        self, points: DataFrame, index: BoxIndex, max_distance: float = CLOSE_RANGE
    ):
        self._index = index
        self._pair = [*points.columns, "box_id"]
        self._in_range = f"dist_sq <= {literal(max_distance * max_distance)}"
        pairs = index.search(
            points,
            "point_id",
            f"{min_distance_sq('xy')} <= {literal(max_distance * max_distance)}",
        )
        box_columns = [
            column for column in index.thinned.kept.columns if column != "scene_id"
        ]
        self._pairs, pair_count = checkpoint_with_aggregates(
            pairs.selectExpr(*points.columns, *box_columns), "count(*)"
        )
        increase_shuffle_partitions(points, pair_count)

    def _seen(self) -> DataFrame:
        exploded_pairs = explode_boxes_to_sectors(
            self._pairs.selectExpr("*", f"{_CLOSE_RANGE_SECTORS} AS sectors")
        )
        sectors = Sectors(exploded_pairs, ["point_id"], self._index.may_crowd_sectors)
        visible_faces = find_unoccluded_in_sectors(
            sectors, f"{IS_EXPOSED} AND {self._in_range}"
        )
        return aggregate(visible_faces, self._pair, f"{face_mask_agg()} AS seen")

    def sightings(self) -> DataFrame:
        """Return the point-box pairs with at least one visible face, with the face bitmask ``seen``."""
        return self._index.thinned.restore(self._seen())

    def verdicts(self) -> DataFrame:
        """Return the point-box pairs with at least one face in range, with the bitmasks ``in_range`` and ``seen``."""
        faces = measured_faces(self._pairs).filter(self._in_range)
        in_range_masks = aggregate(faces, self._pair, f"{face_mask_agg()} AS in_range")
        seen_masks = self._seen().selectExpr("point_id", "box_id", "seen").hint("merge")
        return self._index.thinned.restore(
            in_range_masks.join(seen_masks, ["point_id", "box_id"], "left").na.fill(
                0, ["seen"]
            )
        )


def build_timeline(
    points: DataFrame, max_pause_seconds: int = MAX_PAUSE_SECONDS
) -> DataFrame:
    """Add ``step``, each point's row number within its track, and ``micros``, the time to the next point.

    ``micros`` is null at the end of a track and before a pause longer than ``max_pause_seconds``.
    """
    numbered_points = checkpoint(
        with_row_number(points, ["track_id"], ["recorded_at", "point_id"], "step")
    )
    next_points = numbered_points.selectExpr(
        "track_id", "step - 1 AS step", "recorded_at AS next_at"
    )
    gap_expr = "unix_micros(next_at) - unix_micros(recorded_at)"
    micros_expr = f"IF({gap_expr} <= {int(max_pause_seconds * 1_000_000)}, {gap_expr}, NULL) AS micros"
    return numbered_points.join(next_points, ["track_id", "step"], "left").selectExpr(
        *numbered_points.columns, micros_expr
    )


def _merge_sessions(sessions: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    return merge_intervals(
        sessions,
        group_keys,
        "opens",
        "closes",
        "min_by(first_point_id, opens) AS first_point_id",
        "min(started_at) AS started_at",
        "max(ended_at) AS ended_at",
        "sum(point_count) AS point_count",
    )


def sessionize_sightings(sightings: DataFrame) -> DataFrame:
    """Merge consecutive sightings of ``build_timeline`` points into sessions per track and box.

    Sessions are first merged within fixed-size blocks of steps. Only those that touch a block boundary, at most
    two per block, are then merged in a single task, so a very long track does not cause skew.
    """
    block_size = 2 * HOT_GROUP_ROWS.of(sightings)
    # Intervals are measured in half steps, so a sighting extends to the next step unless the track pauses after it.
    point_intervals = sightings.selectExpr(
        "track_id",
        "box_id",
        "2 * step AS opens",
        "opens + IF(micros IS NULL, 1, 2) AS closes",
        f"opens DIV {block_size} AS block",
        "point_id AS first_point_id",
        "recorded_at AS started_at",
        "recorded_at AS ended_at",
        "1L AS point_count",
    )
    block_sessions = _merge_sessions(point_intervals, ["track_id", "box_id", "block"])
    keyed_sessions = block_sessions.selectExpr(
        "*",
        f"IF(opens % {block_size} = 0 OR closes % {block_size} = 0, 0, opens) AS apart",
    )
    sessions = _merge_sessions(keyed_sessions, ["track_id", "box_id", "apart"])
    return sessions.selectExpr(
        "track_id", "box_id", "first_point_id", "started_at", "ended_at", "point_count"
    )


def with_clearance(points: DataFrame, solid_box_index: BoxIndex) -> DataFrame:
    """Add each located point's nearest solid box (with no range limit), its distance, and whether the point is inside any."""
    distance_sq_expr = min_distance_sq("xyz")
    candidates = solid_box_index.search_least(
        points.selectExpr("point_id", "scene_id", *AXES),
        "point_id",
        "true",
        distance_sq_expr,
        max_distance_sq("xyz"),
    )
    is_inside = " AND ".join(
        f"{axis}_lo < {axis} AND {axis} < {axis}_hi" for axis in AXES
    )
    nearest = aggregate(
        candidates,
        ["point_id"],
        f"min(struct({distance_sq_expr} AS gap, box_id)) AS nearest",
        f"bool_or({is_inside}) AS within",
    )
    return points.join(nearest, "point_id", "left").selectExpr(
        *points.columns,
        "nearest.box_id AS nearest_box_id",
        "sqrt(nearest.gap) AS clearance",
        "coalesce(within, false) AS inside",
    )
