"""A packed R-tree for spatially joining boxes to many small queries, each with its own eye position.

Each scene's boxes are sorted along a space-filling curve, scaled by that scene's typical box size, and split into
tiles with a fixed number of boxes (Kamel and Faloutsos, 1993). Tiles therefore never overflow, regardless of units,
density or stack height. Each tile stores the bounding box of its contents, and no box is replicated.
In a wide scene, tiles are grouped into parent tiles until few remain. A search is one equi-join per level,
and only descends into tiles whose bounds match. It needs no distance limit and produces no duplicate pairs.
"""

import math
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame

from sightline.functions.faces import AXES
from sightline.functions.numbers import filled, finite
from sightline.operators.frames import (
    aggregate,
    break_codegen_stage,
    repartition_by_keys,
    union,
)
from sightline.operators.numbering import with_row_number
from sightline.operators.piles import collapse_duplicates, wrap_uncollapsed
from sightline.operators.skew import LookupTable
from sightline.scratch import checkpoint, checkpoint_with_aggregates
from sightline.settings import (
    PILE_SIZE,
    SECTOR_BOXES,
    TILE_BOXES,
    WIDE_SCENE_TILES,
    tune_shuffle_partitions,
    increase_shuffle_partitions,
)

_TILE_KEYS = ["scene_id", "tile"]
_TILES_PER_PARENT = 32
_BOUND_COLUMNS = [f"{axis}_{side}" for axis in AXES for side in ("lo", "hi")]
_MERGED_BOUNDS_EXPRS = (
    *(f"min({axis}_lo) AS {axis}_lo" for axis in AXES),
    *(f"max({axis}_hi) AS {axis}_hi" for axis in AXES),
    "max(roof) AS roof",
)
_WIDTH = "greatest(x_hi - x_lo, y_hi - y_lo)"
# Widths of a block and of the strips within it, in multiples of the typical box size.
_BLOCK, _STRIP = 32, 4
# The Z-order curve covers 2 ** 14 blocks per axis before it wraps around.
_Z_ORDER_BITS = 14
# Lookup table for bit interleaving: every 7-bit number with two zeros inserted between adjacent bits.
_BIT_SPREAD_TABLE = (
    "array(" + ", ".join(f"{int(f'{value:b}', 8)}L" for value in range(128)) + ")"
)


def _with_bounds(boxes: DataFrame) -> DataFrame:
    return boxes.filter(
        filled(*(f"coalesce({a}_min, {a}_max)" for a in AXES))
    ).selectExpr(
        "*",
        *(f"least({a}_min, {a}_max) AS {a}_lo" for a in AXES),
        *(f"greatest({a}_min, {a}_max) AS {a}_hi" for a in AXES),
        f"IF({filled('x_min', 'x_max', 'y_min', 'y_max')}, z_hi, NULL) AS roof",
    )


def _geometric_mean(length_expr: str) -> str:
    return f"coalesce(pow(2, avg({finite(f'log2({length_expr})')})), 1D)"


def _assign_tiles(
    bounded: DataFrame, scene_stats: LookupTable, max_scene_size: int
) -> DataFrame:
    """Assign boxes to tiles, in Z-order across blocks and in serpentine order along the strips of each block.

    Oversized boxes, such as long walls and slabs, sort last so that they do not inflate the bounds of other tiles.
    """
    normalized = scene_stats.onto(bounded, ["scene_id"]).selectExpr(
        *bounded.columns,
        f"greatest(floor(log(6, try_divide({_WIDTH}, usual_width))), 0) AS oversize",
        *(
            f"try_divide({axis}_lo + {axis}_hi, 2 * usual_width) AS at_{axis}"
            for axis in "xy"
        ),
        "try_divide(z_lo, usual_height) + 1 AS at_z",
        f"{_BIT_SPREAD_TABLE} AS spread_bits",
    )
    block_coords = [f"floor(at_{axis} / {_BLOCK} + 0.5D)" for axis in AXES]
    morton_code = " | ".join(
        f"shiftleft(get(spread_bits, int(shiftright({block}, {bit}) & 127)), {3 * bit + axis_index})"
        for axis_index, block in enumerate(block_coords)
        for bit in range(0, _Z_ORDER_BITS, 7)
    )
    with_sort_keys = normalized.selectExpr(
        *bounded.columns,
        "oversize",
        f"xxhash64({', '.join(f'shiftright({block}, {_Z_ORDER_BITS})' for block in block_coords)}) AS stretch",
        f"{morton_code} AS curve",
        f"floor(at_z / {_STRIP}) AS layer",
        f"floor(at_x / {_STRIP}) AS strip",
        "IF(strip % 2 = 0, at_y, -at_y) AS along",
    )
    sort_keys = [
        "oversize",
        "stretch",
        "curve",
        "layer",
        "strip",
        "along",
        *_BOUND_COLUMNS,
        "box_id",
    ]
    numbered = with_row_number(
        with_sort_keys, ["scene_id"], sort_keys, "place", max_scene_size
    )
    return numbered.selectExpr(
        *bounded.columns, f"(place - 1) DIV {TILE_BOXES.of(bounded)} AS tile"
    )


def _has_duplicate_bounds(leaves: DataFrame) -> bool:
    """Check whether the leaf bounds suggest a large group of duplicate boxes.

    Duplicates are adjacent on the curve, so all but two of a group's tiles have identical bounds.
    """
    max_duplicate_tiles = (
        leaves.groupBy("scene_id", *_BOUND_COLUMNS)
        .count()
        .selectExpr("max(count)")
        .first()[0]
    )
    return (max_duplicate_tiles + 2) * TILE_BOXES.of(leaves) > PILE_SIZE.of(leaves)


def _key_by_parent(tiles: DataFrame, has_parent: str) -> DataFrame:
    """Key tiles by their parent, keeping the original id as ``own_tile``. A scene's root is tile 0."""
    parent_expr = f"IF({has_parent}, own_tile DIV {_TILES_PER_PARENT}, 0L) AS tile"
    return tiles.withColumnRenamed("tile", "own_tile").selectExpr(
        "scene_id", parent_expr, "own_tile", *_BOUND_COLUMNS, "roof"
    )


def _build_parent_levels(leaves: DataFrame, max_top_tiles: int) -> list[LookupTable]:
    """Build parent levels until no scene has more than ``max_top_tiles`` tiles, and return them top level first."""
    levels = []
    tiles = leaves
    max_scene_tiles = math.inf
    while max_scene_tiles > max_top_tiles:
        tiles = checkpoint(
            aggregate(_key_by_parent(tiles, "true"), _TILE_KEYS, *_MERGED_BOUNDS_EXPRS)
        )
        tile_count, max_scene_tiles = (
            tiles.groupBy("scene_id")
            .count()
            .selectExpr("sum(count)", "max(count)")
            .first()
        )
        levels.insert(
            0,
            LookupTable(
                _key_by_parent(
                    tiles, "true" if max_scene_tiles > max_top_tiles else "false"
                ),
                tile_count,
            ),
        )
    return levels


def _mark_non_nullable(df: DataFrame, columns: list[str]) -> DataFrame:
    """Mark the given double columns as non-nullable, which keeps a join's generated code small enough to compile."""
    return df.na.fill(
        math.nan,
        [name for name, dtype in df.dtypes if dtype == "double" and name in columns],
    )


def _probe_level(frontier: DataFrame, level: LookupTable, touches: str) -> DataFrame:
    """Join each probe to the children of its current tile that satisfy ``touches``.

    Whichever side is small is broadcast, so a few probes never cause a large index to be shuffled.
    """
    children = _mark_non_nullable(level.table, _BOUND_COLUMNS)
    if level.is_small:
        return (
            LookupTable(children, level.rows)
            .onto(_mark_non_nullable(frontier, frontier.columns), _TILE_KEYS)
            .filter(touches)
        )
    frontier, row_count = checkpoint_with_aggregates(frontier, "count(*)")
    increase_shuffle_partitions(frontier, row_count * TILE_BOXES.of(frontier))
    return (
        LookupTable(_mark_non_nullable(frontier, frontier.columns), row_count)
        .onto(children, _TILE_KEYS)
        .filter(touches)
    )


class BoxIndex:
    """A spatial index of boxes, queried with predicates on their bounds ``x_lo`` to ``z_hi``.

    Boxes and tiles also have ``roof``, the height of their highest horizontal face with complete coordinates.
    With ``thin``, a search may return only two boxes per group of duplicates; ``thinned.restore`` adds the rest.
    """

    def __init__(self, boxes: DataFrame, thin: bool = True):
        bounded = _with_bounds(boxes)
        wide_threshold = WIDE_SCENE_TILES.of(boxes)
        size_aggs = [
            "count(*) AS size",
            f"ceil(count(*) / {TILE_BOXES.of(boxes)}) AS tiles",
        ]
        scale_aggs = [
            f"{_geometric_mean(_WIDTH)} AS usual_width",
            f"{_geometric_mean('z_hi - z_lo')} AS usual_height",
        ]
        total_aggs = [
            "count(*)",
            "sum(tiles)",
            "sum(size)",
            "max(size)",
            f"count_if(tiles > {wide_threshold})",
        ]
        scene_stats, *totals = checkpoint_with_aggregates(
            aggregate(bounded, ["scene_id"], *size_aggs, *scale_aggs), *total_aggs
        )
        scene_count, leaf_count, box_count, max_scene_size, wide_count = (
            total or 0 for total in totals
        )
        self.may_crowd_sectors = max_scene_size > SECTOR_BOXES.of(boxes)
        tune_shuffle_partitions(boxes, box_count)

        tiled = checkpoint(
            _assign_tiles(
                bounded, LookupTable(scene_stats, scene_count), max_scene_size
            )
        )
        leaves = checkpoint(aggregate(tiled, _TILE_KEYS, *_MERGED_BOUNDS_EXPRS))
        should_collapse = (
            thin
            and max_scene_size > PILE_SIZE.of(boxes)
            and _has_duplicate_bounds(leaves)
        )
        collapsed = (
            collapse_duplicates(tiled) if should_collapse else wrap_uncollapsed(tiled)
        )
        self.thinned = replace(
            collapsed, kept=collapsed.kept.select(*boxes.columns, "copies")
        )
        self._boxes = LookupTable(collapsed.kept, box_count)
        self._upper_levels = []
        if wide_count:
            self._wide = LookupTable(
                checkpoint(
                    scene_stats.filter(f"tiles > {wide_threshold}").select(
                        "scene_id", "tiles"
                    )
                ),
                wide_count,
            )
            leaves = self._wide.onto(leaves, ["scene_id"], "left")
            self._upper_levels = _build_parent_levels(
                leaves.filter("tiles IS NOT NULL"), max(wide_threshold // 8, 1)
            )
        self._leaves = LookupTable(
            _key_by_parent(leaves, "tiles IS NOT NULL" if wide_count else "false"),
            leaf_count,
        )

    def search(self, probes: DataFrame, key: str, touches: str) -> DataFrame:
        """Join each probe, identified by ``key``, to the boxes in its scene that satisfy ``touches``.

        The predicate must be monotonic: if it holds for some bounds, it must hold for any enclosing bounds.
        The double columns of ``probes`` must not contain nulls.
        """
        return self._descend(
            probes,
            key,
            touches,
            lambda frontier, level: _probe_level(frontier, level, touches),
        )

    def search_least(
        self, probes: DataFrame, key: str, touches: str, at_best: str, at_worst: str
    ) -> DataFrame:
        """Run ``search`` with branch-and-bound pruning of boxes that cannot have a probe's minimum cost. Ties are kept.

        ``at_best`` must be a lower bound on the cost of everything within the bounds. ``at_worst`` must be an
        upper bound on the cost of at least one item within them, or null if there is no such guarantee.
        """
        may_be_minimum = f"coalesce({at_best} <= to_beat, true)"

        def probe_and_prune(frontier: DataFrame, level: LookupTable) -> DataFrame:
            frontier = checkpoint(frontier.drop("to_beat"))
            upper_bounds = aggregate(
                _probe_level(frontier, level, touches),
                [key],
                f"min({at_worst}) AS to_beat",
            )
            return _probe_level(
                repartition_by_keys(frontier, key).join(
                    upper_bounds.hint("merge"), key
                ),
                level,
                touches,
            ).filter(may_be_minimum)

        return self._descend(probes, key, touches, probe_and_prune, "to_beat").filter(
            may_be_minimum
        )

    def _descend(
        self,
        probes: DataFrame,
        key: str,
        touches: str,
        probe_fn: Callable[[DataFrame, LookupTable], DataFrame],
        *extra_columns: str,
    ) -> DataFrame:
        def descend_level(frontier: DataFrame, level: LookupTable) -> DataFrame:
            tiles = probe_fn(frontier, level)
            return break_codegen_stage(
                tiles.selectExpr(*probes.columns, *extra_columns, "own_tile AS tile")
            )

        frontier = repartition_by_keys(probes, key).selectExpr("*", "0L AS tile")
        if self._upper_levels:
            root_frontier = checkpoint(self._wide.onto(frontier, ["scene_id"], "left"))
            frontier = root_frontier.filter("tiles IS NOT NULL")
            for level in self._upper_levels:
                frontier = descend_level(frontier, level)
            frontier = union([frontier, root_frontier.filter("tiles IS NULL")])
        return break_codegen_stage(
            _probe_level(descend_level(frontier, self._leaves), self._boxes, touches)
        )
