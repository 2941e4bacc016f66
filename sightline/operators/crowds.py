"""Skew handling for dense sectors that a finer angular resolution cannot split, such as those through a tall tower.

Targets in a skewed sector are sorted into compact cells, which are distributed across all tasks. A blocker is
replicated only to the cells whose bounds it could occlude, skipping cells that nearer boxes fully occlude.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from sightline.functions.faces import FACE_NAMES
from sightline.operators.frames import (
    aggregate,
    break_codegen_stage,
    repartition_by_keys,
)
from sightline.operators.numbering import with_row_number
from sightline.operators.sectors import explode_boxes_to_sectors, get_pairs_with_sectors
from sightline.operators.skew import LookupTable
from sightline.operators.slots import partition_by_slot, with_slot
from sightline.operators.views import Views
from sightline.scratch import checkpoint
from sightline.settings import SECTOR_BOXES

SideTransform = Callable[[DataFrame], DataFrame]


class CellRule(NamedTuple):
    """Defines how one kind of sight line is bucketed into cells and which blockers each cell needs."""

    # Sort expressions for targets. Adjacent targets in this order share a cell.
    order: Sequence[str]
    # Aggregate expressions over a cell's targets, aliased ``cell_*``.
    bounds: Sequence[str]
    # Predicate on a blocker and the cell bounds. Must be true if the blocker occludes any target within them.
    may_block: str
    # Predicate that may be true only if the blocker occludes every target in the cell.
    # Blockers behind two such boxes, by ``dist_sq``, are pruned from the cell.
    blocks_all: str | None = None


class JoinInputs(NamedTuple):
    """Arguments for ``join_blockers``: targets, their candidate blockers and the join ``keys``."""

    targets: DataFrame
    blockers: DataFrame
    keys: list[str]


class Sectors:
    """Boxes replicated per sector, split into already partitioned ``ordinary`` sectors and any skewed ones.

    Sector sizes are computed only if ``may_be_crowded`` is set, which keeps query plans simple for other data.
    A sector is never treated as skewed unless its row count exceeds the aggregate ``typical_size_expr``.
    """

    def __init__(
        self,
        copies: DataFrame,
        view_keys: Sequence[str],
        may_be_crowded: bool,
        typical_size_expr: str = "0",
    ):
        self.key = [*view_keys, "sector"]
        self._crowds = None
        if may_be_crowded:
            sector_sizes = aggregate(
                copies, self.key, "count(*) AS crowd", f"{typical_size_expr} AS usual"
            )
            skewed_sectors = LookupTable(
                sector_sizes.filter(
                    f"crowd > greatest(usual, {SECTOR_BOXES.of(copies)})"
                ).drop("usual")
            )
            self._crowds = skewed_sectors if skewed_sectors.rows else None
        self.ordinary = partition_by_slot(self._outside_crowds(copies), self.key)
        if self._crowds:
            self._crowded = checkpoint(
                repartition_by_keys(
                    self._crowds.onto(copies, self.key), *self.key, "box_id"
                )
            )

    @classmethod
    def of(cls, views: Views, pairs: DataFrame | None = None) -> "Sectors":
        """Build sectors from ``views``, or from a subset of their ``get_pairs_with_sectors`` rows."""
        return cls.of_copies(
            views,
            explode_boxes_to_sectors(
                get_pairs_with_sectors(views) if pairs is None else pairs
            ),
        )

    @classmethod
    def of_copies(cls, views: Views, copies: DataFrame, *extra_keys: str) -> "Sectors":
        """Build sectors from boxes already exploded by sector, adding ``extra_keys`` to the partition key.

        In a uniformly distributed scene, each sector holds a small multiple of the square root of the view size.
        There are so many such sectors that splitting them into cells would only add overhead.
        """
        typical_size_expr = "0" if views.has_stacks else "8 * sqrt(max(view_size))"
        return cls(
            copies,
            [*views.key, *extra_keys],
            views.hot_scenes is not None,
            typical_size_expr,
        )

    def _outside_crowds(self, df: DataFrame) -> DataFrame:
        return (
            self._crowds.onto(df, self.key, "left")
            .filter("crowd IS NULL")
            .drop("crowd")
            if self._crowds
            else df
        )

    def meetings(
        self,
        targets: SideTransform | DataFrame,
        blockers: SideTransform,
        rule: CellRule,
    ) -> list[JoinInputs]:
        """Return the join inputs for the ordinary sectors, followed by those for any skewed sectors.

        Both sides are derived from the boxes, unless ``targets`` is a DataFrame with a ``sector`` column.
        """
        is_transform = callable(targets)
        ordinary_targets = (
            targets(self.ordinary) if is_transform else self._outside_crowds(targets)
        )
        join_inputs = [JoinInputs(ordinary_targets, blockers(self.ordinary), self.key)]
        if self._crowds:
            skewed_targets = (
                targets(self._crowded)
                if is_transform
                else self._crowds.onto(targets, self.key)
            )
            join_inputs.append(
                self._in_cells(
                    skewed_targets, break_codegen_stage(blockers(self._crowded)), rule
                )
            )
        return join_inputs

    def _in_cells(
        self, targets: DataFrame, blockers: DataFrame, rule: CellRule
    ) -> JoinInputs:
        """Add a ``cell`` join key to both sides. Targets in the same cell have consecutive ``place`` values."""
        cell_keys = [*self.key, "cell"]
        # The same face of similar boxes lies in a similar position, so each cell holds a single face number.
        targets_with_side = targets.selectExpr(
            "*", f"{'face_no' if 'face_no' in targets.columns else 0} AS side"
        )
        sort_exprs = [*rule.order, f"xxhash64({', '.join(targets.columns)})"]
        cell_expr = f"place DIV ceil(sqrt(crowd * {SECTOR_BOXES.of(targets)}) / 4) * {len(FACE_NAMES)} + side"
        numbered = with_row_number(
            targets_with_side, [*self.key, "side"], sort_exprs, "place"
        )
        cell_targets = checkpoint(
            numbered.selectExpr(*targets.columns, "place", f"{cell_expr} AS cell")
        )
        cell_bounds = LookupTable(
            aggregate(cell_targets, cell_keys, *rule.bounds).na.fill(0)
        )
        is_candidate = rule.may_block
        if rule.blocks_all:
            min_distance_exprs = (
                f"min(IF(pmod(xxhash64(box_id), 2) = {bucket}, dist_sq, NULL)) AS wall_{bucket}"
                for bucket in (0, 1)
            )
            full_occluders = aggregate(
                break_codegen_stage(
                    cell_bounds.onto(blockers, self.key).filter(rule.blocks_all)
                ),
                cell_keys,
                *min_distance_exprs,
            )
            cell_bounds = LookupTable(
                cell_bounds.table.join(full_occluders, cell_keys, "left")
            )
            is_candidate = f"NOT coalesce(dist_sq > wall_0 AND dist_sq > wall_1, false) AND {is_candidate}"
        cell_blockers = break_codegen_stage(
            cell_bounds.onto(blockers, self.key).filter(is_candidate)
        )
        return JoinInputs(
            repartition_by_keys(with_slot(cell_targets, cell_keys), "slot"),
            with_slot(cell_blockers, cell_keys),
            cell_keys,
        )
