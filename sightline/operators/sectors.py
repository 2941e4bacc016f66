"""Angular partitioning for joins between sight lines and the obstacles around an eye.

All sight lines of a view start at its eye, so a line can only intersect boxes that span its bearing.
The circle is divided into equal sectors and each box is replicated to the sectors it spans. Sector
width roughly matches the average angular width of a box, so the replication factor is about two
regardless of scene size or distance, and a very large scene is spread over thousands of join keys.
In a small view, replication costs more than the comparisons it saves, so wider sectors can be used.

From a high viewpoint most faces are visible, and each would be compared with an entire sector.
Shadows are short from there, though, so a large view's sectors are also divided into rings a few
shadow lengths deep. A box is replicated only as far out as it could hide the scene's lowest point.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sightline.functions.numbers import INFINITY, finite
from sightline.operators.frames import aggregate
from sightline.operators.slots import partition_by_slot
from sightline.operators.views import Views
from sightline.scratch import checkpoint
from sightline.settings import BELT_BOXES, HOT_GROUP_ROWS, VAST_VIEW_BOXES

# Bearings are measured in turns. The margin absorbs rounding error and is safe because an exact test always follows.
_MARGIN = "1e-9D"
_MIN_SECTOR_WIDTH = "1e-7D"
# How many doublings of squared distance the rings cover, inward from the view's outer edge, and their maximum resolution.
_RING_DOUBLINGS, _MOST_RINGS_PER_DOUBLING = 20, 64

SMALL_VIEW_THRESHOLD = 1024
# A ``fineness`` that widens sectors for views below the threshold, so most of their boxes are shuffled and sorted only once.
SMALL_VIEW_RESOLUTION = f"least(count(*) / {SMALL_VIEW_THRESHOLD}, 1)"

_BOX_EXTENT = (
    "least(x_min, x_max) - x AS west",
    "greatest(x_min, x_max) - x AS east",
    "least(y_min, y_max) - y AS south",
    "greatest(y_min, y_max) - y AS north",
)
_MIN_DIST_SQ = (
    "(pow(greatest(west, -east, 0D), 2) + pow(greatest(south, -north, 0D), 2))"
)
MAX_DIST_SQ = (
    "(greatest(west * west, east * east) + greatest(south * south, north * north))"
)

# The two corners that bound a rectangle's angular extent from the eye, in anticlockwise order.
_ARC_ENDPOINTS = (
    "IF(south > 0 OR north >= 0 AND east < 0, east, west) AS start_x",
    "IF(west > 0 OR east >= 0 AND south > 0, south, north) AS start_y",
    "IF(south > 0 OR north >= 0 AND west > 0, west, east) AS end_x",
    "IF(west > 0 OR east >= 0 AND north < 0, north, south) AS end_y",
    "atan2(start_y, start_x) / (2 * pi()) AS arc_start",
    "abs(atan2(start_x * end_y - start_y * end_x, start_x * end_x + start_y * end_y)) AS opening",
    "IF(west <= 0 AND east >= 0 AND south <= 0 AND north >= 0, 1D, nanvl(opening / (2 * pi()), 1D)) AS arc",
)


def sector_index(dx: str = "dx", dy: str = "dy") -> str:
    """Return SQL for the index, from 0 to ``sectors - 1``, of the sector that contains a sight line."""
    return f"pmod(floor(atan2({dy}, {dx}) / (2 * pi()) * sectors), sectors)"


def _ring_index(dist_sq: str) -> str:
    """Return SQL for the ring that contains a squared distance: 0 at or beyond the outer edge, negative further in."""
    clamped_ratio = (
        f"least(greatest({dist_sq} / rim_sq, pow(2, -{_RING_DOUBLINGS})), 1D)"
    )
    return f"IF(ring_scale = 0, 0L, floor(log2({clamped_ratio}) * ring_scale))"


def center_sector(
    faces: DataFrame, dx: str = "dx", dy: str = "dy", dist_sq: str = "dist_sq"
) -> str:
    """Return SQL for the ``sector`` that contains a measured face's centre. Each ring, if any, has its own index range."""
    return sector_index(dx, dy) + (
        f" + sectors * {_ring_index(dist_sq)}" if "ring_scale" in faces.columns else ""
    )


def filter_to_center_sector(faces: DataFrame) -> DataFrame:
    """Deduplicate replicated faces by keeping the row in the sector that contains the face's centre."""
    return faces.filter(f"{center_sector(faces)} <=> sector")


def count_sectors(
    rectangles: DataFrame, view: Sequence[str], fineness: str = "1", *also: str
) -> DataFrame:
    """Compute each view's ``view_size`` and the number of ``sectors`` at which its average rectangle spans ``fineness`` sectors."""
    sector_count_expr = (
        f"ceil({fineness} / greatest(avg(arc), {_MIN_SECTOR_WIDTH})) AS sectors"
    )
    return aggregate(
        rectangles.selectExpr("*", *_ARC_ENDPOINTS),
        view,
        sector_count_expr,
        "count(*) AS view_size",
        *also,
    )


def _count_sectors_and_rings(
    boxes: DataFrame, view: Sequence[str], fineness: str
) -> DataFrame:
    """Extend ``count_sectors`` with ``ring_scale``, the rings per doubling of squared distance (0 for no rings).

    Very large views also get a ``belts`` count and a ``belt_depth`` that is robust to distant outliers.
    """
    log_distance = finite(f"ln({MAX_DIST_SQ}) / 2")
    view_stats = count_sectors(
        boxes,
        view,
        fineness,
        f"max({MAX_DIST_SQ}) AS rim_sq",
        "max(z - least(z_min, z_max)) AS deepest",
        "avg(z - greatest(z_min, z_max)) AS usual_drop",
        "avg(arc) * 2 * pi() AS usual_girth",
        f"sqrt(12) * exp(avg({log_distance})) * stddev_pop({log_distance}) AS depth",
    )
    ring_depth = "4 * log2(deepest / usual_drop + usual_girth)"
    should_use_rings = (
        f"view_size > {HOT_GROUP_ROWS.of(boxes) // 4} AND usual_drop > 0 AND rim_sq > 0"
    )
    ring_scale_expr = f"IF({should_use_rings}, floor(1 / greatest({ring_depth}, 1 / {_MOST_RINGS_PER_DOUBLING})), 0) AS ring_scale"
    should_use_belts = f"view_size > {VAST_VIEW_BOXES.of(boxes)} AND depth > 0"
    belt_count_expr = f"IF({should_use_belts}, ceil(2 * view_size / sectors / {BELT_BOXES.of(boxes)}), 0) AS belts"
    return view_stats.selectExpr(
        "* EXCEPT (usual_drop, usual_girth, depth)",
        ring_scale_expr,
        belt_count_expr,
        "try_divide(depth, belts) AS belt_depth",
    )


def get_eyes_with_sectors(
    views: Views, fineness: str = "1", rings: bool = True
) -> DataFrame:
    """Return the eyes that have boxes to evaluate, each with the sector parameters for its view."""
    count_fn = (
        _count_sectors_and_rings
        if rings and views.hot_scenes is not None
        else count_sectors
    )
    eyes = count_fn(
        views.pairs_to_judge().selectExpr("*", *_BOX_EXTENT),
        views.eyes.columns,
        fineness,
    )
    return checkpoint(eyes.na.fill(0))


def get_pairs_with_sectors(
    views: Views, fineness: str = "1", rings: bool = True
) -> DataFrame:
    """Return the boxes to evaluate, each paired with its scene's eyes from ``get_eyes_with_sectors``."""
    return views.pairs_to_judge(
        get_eyes_with_sectors(views, fineness, rings).drop("belts", "belt_depth")
    )


def explode_to_sectors(rectangles: DataFrame) -> DataFrame:
    """Explode each rectangle to one row per ``sector`` it spans, with ``fills_sector`` marking full coverage."""
    first_sector = f"floor((arc_start - {_MARGIN}) * sectors)"
    last_sector = f"least(floor((arc_start + arc + {_MARGIN}) * sectors), {first_sector} + sectors - 1)"
    exploded = rectangles.selectExpr("*", *_ARC_ENDPOINTS).selectExpr(
        "*", f"explode(sequence({first_sector}, {last_sector})) AS turn"
    )
    fills_sector = f"turn > (arc_start + {_MARGIN}) * sectors AND turn + 1 < (arc_start + arc - {_MARGIN}) * sectors"
    return exploded.selectExpr(
        *rectangles.columns,
        "coalesce(pmod(turn, sectors), 0) AS sector",
        f"{fills_sector} AS fills_sector",
    )


def _explode_to_rings(rectangles: DataFrame, max_dist_sq: str) -> DataFrame:
    """Apply ``explode_to_sectors``, then explode to each ring from the rectangle's nearest point out to ``max_dist_sq``."""
    with_ring_range = rectangles.selectExpr(
        "*",
        f"{_ring_index(f'{_MIN_DIST_SQ} * (1 - {_MARGIN})')} AS first_ring",
        f"{_ring_index(f'{max_dist_sq} * (1 + {_MARGIN})')} AS last_ring",
    )
    exploded = explode_to_sectors(with_ring_range).selectExpr(
        "*", "explode(sequence(first_ring, last_ring)) AS ring"
    )
    return exploded.selectExpr(
        *rectangles.columns, "sector + sectors * ring AS sector", "fills_sector"
    )


def explode_targets_to_sectors(rectangles: DataFrame) -> DataFrame:
    """Explode each rectangle to one row per sector, indexed as in ``center_sector``, that contains any of its points."""
    if "ring_scale" in rectangles.columns:
        return _explode_to_rings(rectangles, MAX_DIST_SQ)
    return explode_to_sectors(rectangles)


def explode_boxes_to_sectors(pairs: DataFrame) -> DataFrame:
    """Apply ``explode_to_sectors`` to box-eye pairs that include the eye's ``sectors`` count."""
    boxes = pairs.selectExpr("*", *_BOX_EXTENT)
    if "ring_scale" not in pairs.columns:
        return explode_to_sectors(boxes).selectExpr(
            *pairs.columns, "sector", "fills_sector"
        )
    shadow_scale_expr = f"IF(z > greatest(z_min, z_max), deepest / (z - greatest(z_min, z_max)), {INFINITY}) AS stretch"
    exploded = _explode_to_rings(
        boxes.selectExpr("*", shadow_scale_expr), f"{MAX_DIST_SQ} * stretch * stretch"
    )
    return exploded.selectExpr(*pairs.columns, "sector", "fills_sector")


def partition_boxes_by_sector(pairs: DataFrame, view: Sequence[str]) -> DataFrame:
    """Apply ``explode_boxes_to_sectors`` and repartition by sector, so the shuffle runs before each box expands to six faces."""
    return partition_by_slot(explode_boxes_to_sectors(pairs), [*view, "sector"])
