"""Deduplication of identical boxes (piles) and pruning of boxes that share a footprint (stacks).

No spatial key can partition identical boxes, and comparing them pairwise is quadratic. However, they
all get the same visibility results, and two of them hide everything the whole group would. So only two
are evaluated, and the second one's results are copied to the rest. In a stack, only the highest boxes
can be visible.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from sightline.functions.faces import BOX_COORDINATES
from sightline.functions.numbers import filled
from sightline.operators.frames import aggregate, top_n_per_group
from sightline.operators.skew import LookupTable, join_group_attributes
from sightline.scratch import checkpoint
from sightline.settings import PILE_SIZE

FOOTPRINT_COLUMNS = ("x_min", "y_min", "x_max", "y_max")


@dataclass(frozen=True)
class CollapsedRows:
    """Rows to evaluate (``kept``), each representing ``copies`` input rows, and the removed duplicates (``set_aside``)."""

    kept: DataFrame
    set_aside: DataFrame | None = None
    member: str = "box_id"

    def restore(self, results: DataFrame) -> DataFrame:
        """Copy each representative's results to the duplicates it replaced.

        If ids are not unique across scenes, ``results`` must include the scene columns.
        """
        if self.set_aside is None:
            return results
        results = checkpoint(results)
        representative_results = results.withColumnRenamed(self.member, "stand_in")
        join_keys = [
            column
            for column in self.set_aside.columns
            if column in representative_results.columns
        ]
        return results.union(
            join_group_attributes(
                representative_results, self.set_aside, join_keys
            ).selectExpr(*results.columns)
        )


def wrap_uncollapsed(df: DataFrame) -> CollapsedRows:
    """Wrap ``df`` without deduplicating it, setting ``copies`` to 1 on every row."""
    return CollapsedRows(df.selectExpr("*", "1L AS copies"))


def collapse_duplicates(
    df: DataFrame,
    scene_keys: Sequence[str] = ("scene_id",),
    geometry_cols: Sequence[str] = BOX_COORDINATES,
    id_col: str = "box_id",
) -> CollapsedRows:
    """Keep the first and last row by ``id_col`` in each large duplicate group. The last represents the removed rows."""
    keyed = df.selectExpr(
        "*", f"struct({', '.join((*scene_keys, *geometry_cols))}) AS pile"
    )
    group_stats = aggregate(
        keyed,
        ["pile"],
        "count(*) AS size",
        f"min({id_col}) AS first_id",
        f"max({id_col}) AS stand_in",
    )
    duplicate_groups = LookupTable(
        group_stats.filter(f"size > {max(PILE_SIZE.of(df), 2)}")
    )
    if not duplicate_groups.rows:
        return wrap_uncollapsed(df)
    with_stats = checkpoint(duplicate_groups.onto(keyed, ["pile"], "left").drop("pile"))
    is_redundant = f"coalesce({id_col} > first_id AND {id_col} < stand_in, false)"
    return CollapsedRows(
        with_stats.filter(f"NOT {is_redundant}").selectExpr(
            *df.columns, f"IF({id_col} = stand_in, size - 1, 1L) AS copies"
        ),
        with_stats.filter(is_redundant).selectExpr(*scene_keys, id_col, "stand_in"),
        id_col,
    )


def mark_overtopped(boxes: DataFrame, scene_keys: Sequence[str]) -> DataFrame:
    """Flag a box in a large stack as ``overtopped`` if each face is below the matching face of the top two boxes."""
    stack_keys = [*scene_keys, *FOOTPRINT_COLUMNS]
    large_stacks = (
        boxes.groupBy(*stack_keys).count().filter(f"count > {PILE_SIZE.of(boxes)}")
    )
    stacked_boxes = join_group_attributes(
        boxes.filter(filled("z_min", "z_max")), large_stacks, stack_keys
    )
    top_two = top_n_per_group(
        stacked_boxes, stack_keys, "z_max DESC, z_min DESC", 2, "place"
    )
    height_limits = aggregate(
        top_two,
        stack_keys,
        "min(z_max) AS top_limit",
        "min(z_min + z_max) AS wall_limit",
    )
    is_overtopped = "coalesce(greatest(z_min, z_max) < top_limit AND z_min + z_max < wall_limit, false)"
    return join_group_attributes(boxes, height_limits, stack_keys, "left").selectExpr(
        *boxes.columns, f"{is_overtopped} AS overtopped"
    )


def drop_overtopped(pairs: DataFrame) -> DataFrame:
    """Drop ``overtopped`` boxes, which are hidden under the line-of-sight rule and redundant as blockers.

    They are kept when the eye is directly above or below a face's centre, where all heights are equally steep.
    """
    is_vertically_aligned = " AND ".join(
        f"{axis} IN ({axis}_min, ({axis}_min + {axis}_max) * 0.5D, {axis}_max)"
        for axis in "xy"
    )
    return pairs.filter(f"NOT overtopped OR {is_vertically_aligned}").drop("overtopped")
