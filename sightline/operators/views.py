"""Views: viewers joined with the boxes in their scenes."""

from collections.abc import Sequence
from copy import copy
from dataclasses import replace

from pyspark.sql import DataFrame

from sightline.functions.faces import face_mask_agg
from sightline.functions.numbers import checksum, filled
from sightline.operators.faces import Position, filter_located_eyes, with_viewer
from sightline.operators.frames import (
    aggregate,
    over_clause,
    repartition_by_keys,
    union,
)
from sightline.operators.piles import (
    drop_overtopped,
    mark_overtopped,
    collapse_duplicates,
    wrap_uncollapsed,
)
from sightline.operators.skew import (
    ESTIMATED_JOIN_ROWS,
    join_group_attributes,
    skew_aware_join,
    copartition_with_salted_join,
    find_skewed_groups,
    find_skewed_groups_with_totals,
    salted_join,
)
from sightline.scratch import checkpoint
from sightline.settings import (
    PILE_SIZE,
    tune_shuffle_partitions,
    increase_shuffle_partitions,
    partitions,
)

# Boxes with a similar footprint size and position share a shape hash. The 0.37 offset keeps round numbers off bucket boundaries.
_SIZE_BUCKET = (
    "pow(2, floor(log2(greatest(abs(x_max - x_min), abs(y_max - y_min))) + 0.37D))"
)
_POSITION_BUCKET = ", ".join(
    f"floor(try_divide({axis}_min + {axis}_max, {_SIZE_BUCKET}) + 0.37D)"
    for axis in "xy"
)
_SHAPE_HASH = f"xxhash64({_SIZE_BUCKET}, {_POSITION_BUCKET}) AS shape"


def pair_with_viewers(boxes: DataFrame, viewers: DataFrame) -> DataFrame:
    """Join each box with every viewer in its scene."""
    return skew_aware_join(boxes, viewers, ["scene_id"])


def filter_boxes_by_scenes(boxes: DataFrame, scene_rows: DataFrame) -> DataFrame:
    """Filter the boxes to the scenes in ``scene_rows`` and checkpoint them, so other scenes are never shuffled."""
    return checkpoint(
        join_group_attributes(
            boxes, scene_rows.select("scene_id").distinct(), ["scene_id"]
        )
    )


class Views:
    """Input to every occlusion rule. Each row of ``viewers`` is one view, identified by the ``key`` columns.

    Construction profiles the scenes in one pass, to detect skewed scenes that are too large for one task and
    stacks of co-located boxes. Data with neither gets a plain query plan. With ``thin=False``, duplicate boxes
    are not collapsed and each is evaluated separately. With ``tallied=True``, the same pass computes
    ``pair_count``, the row count of ``all_pairs``. That pass also tunes the number of shuffle partitions.

    With ``marked_in_place=True``, ``mark`` co-partitions the face masks with the pairs instead of shuffling the pairs.
    This requires that no key value identifies viewers in more than one scene.
    """

    _TOTALS = ("coalesce(sum(left_rows * right_rows), 0) AS pair_count",)
    layouts: DataFrame | None = None

    def __init__(
        self,
        boxes: DataFrame,
        viewers: DataFrame,
        key: Sequence[str] = ("viewer_id",),
        scene_key: Sequence[str] = ("scene_id",),
        thin: bool = True,
        tallied: bool = False,
        marked_in_place: bool = False,
    ):
        self.boxes, self.eyes = boxes, viewers
        self.key, self.scene = list(key), list(scene_key)
        self.key_and_scene = list(dict.fromkeys([*key, *scene_key]))
        self._pair_ids = (["box_id"], self.key) if marked_in_place else None
        load_expr = f"{ESTIMATED_JOIN_ROWS} + double(stack) * stack * right_rows"
        scene_sizes = self._scene_sizes()
        total_work_expr = f"coalesce(sum({ESTIMATED_JOIN_ROWS}), 0D) AS work"
        initial_partitions = partitions(boxes)
        skewed_scenes, self._totals = find_skewed_groups_with_totals(
            scene_sizes, load_expr, total_work_expr, *(self._TOTALS if tallied else ())
        )
        tune_shuffle_partitions(boxes, self._totals["work"])
        if (
            skewed_scenes is not None
            and partitions(boxes) > initial_partitions
            and skewed_scenes.count() >= 2 * initial_partitions
        ):
            # The skewed-scene list hit its size limit, and the omitted scenes may be too large for the smaller partitions.
            skewed_scenes = find_skewed_groups(scene_sizes, load_expr)
        self.hot_scenes, self.pair_count = skewed_scenes, self._totals.get("pair_count")
        self.has_stacks = (
            skewed_scenes is not None
            and not skewed_scenes.filter(f"stack > {PILE_SIZE.of(boxes)}").isEmpty()
        )
        self.thinned = (
            collapse_duplicates(boxes, scene_key)
            if thin and self.has_stacks
            else wrap_uncollapsed(boxes)
        )

    def _scene_sizes(self) -> DataFrame:
        """Return each scene's box count (``left_rows``), viewer count (``right_rows``) and largest ``stack`` size."""
        boxes_and_viewers = union(
            [
                self.boxes.selectExpr(*self.scene, _SHAPE_HASH),
                self.eyes.selectExpr(*self.scene),
            ]
        )
        return aggregate(
            boxes_and_viewers.groupBy(*self.scene, "shape").count(),
            self.scene,
            "sum(IF(shape IS NULL, 0, count)) AS left_rows",
            "sum(IF(shape IS NULL, count, 0)) AS right_rows",
            "max(IF(shape IS NULL, 0, count)) AS stack",
        )

    def make_room(self, scale_factor: float) -> None:
        """Increase shuffle partitions for work that holds ``scale_factor`` times the data per pair of a plain visibility check."""
        increase_shuffle_partitions(self.boxes, scale_factor * self._totals["work"])

    def all_pairs(self) -> DataFrame:
        """Join each box with every viewer in its scene, including those with missing coordinates."""
        return salted_join(
            self.boxes, self.eyes, self.scene, self.hot_scenes, ids=self._pair_ids
        )

    def pairs_to_judge(self, viewers: DataFrame | None = None) -> DataFrame:
        """Join the ``thinned`` boxes with the located viewers, or with the given ``viewers`` derived from them."""
        pairs = self._pair_kept_boxes(viewers)
        return drop_overtopped(pairs) if "overtopped" in pairs.columns else pairs

    def _pair_kept_boxes(self, viewers: DataFrame | None) -> DataFrame:
        viewers = filter_located_eyes(self.eyes) if viewers is None else viewers
        return salted_join(self.thinned.kept, viewers, self.scene, self.hot_scenes)

    def without_overtopped(self) -> "Views":
        """Return a copy with large stacks pruned to their top boxes. Only valid for finding visible faces."""
        pruned = copy(self)
        if self.has_stacks:
            pruned.thinned = replace(
                self.thinned, kept=mark_overtopped(self.thinned.kept, self.scene)
            )
        return pruned

    def mark(
        self, faces: DataFrame, mask_column: str, by_box: bool = False
    ) -> DataFrame:
        """Return ``all_pairs`` with a bitmask of the box's faces that appear in ``faces`` for that view.

        Results are shuffled as one row per box and only exploded to six rows on write. ``by_box`` clusters the
        pairs by box, so that the repeated coordinates compress well in shuffles and output files.
        """
        pairs = self.all_pairs()
        pair_key = [*self.key, "box_id"]
        if self._pair_ids:
            return self._mark_in_place(pairs, faces, mask_column)
        masks = aggregate(faces, pair_key, f"{face_mask_agg()} AS {mask_column}")
        if not by_box:
            return pairs.join(masks.hint("merge"), pair_key, "left")
        # A join would reshuffle on the full join key, whereas a window reuses the existing partitioning.
        pairs_and_masks = repartition_by_keys(
            union(
                [
                    pairs.selectExpr("*", "true AS is_pair"),
                    masks.filter(filled(*pair_key)),
                ]
            ),
            "box_id",
        )
        marked = pairs_and_masks.selectExpr(
            *pairs.columns,
            "is_pair",
            f"max({mask_column}) {over_clause(['box_id', *self.key])} AS {mask_column}",
        )
        return marked.filter("is_pair").drop("is_pair")

    def _mark_in_place(
        self, pairs: DataFrame, faces: DataFrame, mask_column: str
    ) -> DataFrame:
        pair_key = list(dict.fromkeys([*self.scene, "box_id", *self.key]))
        masks = aggregate(
            faces.filter(filled(*pair_key)), pair_key, f"{face_mask_agg()} AS found"
        )
        masks = copartition_with_salted_join(
            masks, self.scene, self.hot_scenes, self._pair_ids
        )
        # A union of co-partitioned inputs preserves their partitioning, so the window needs no shuffle.
        marked = union([pairs, masks]).selectExpr(
            "*",
            f"max(found) {over_clause(masks.drop('found').columns)} AS {mask_column}",
        )
        return marked.filter("found IS NULL").drop("found", "salt")


class ViewsFromPosition(Views):
    """One view per scene, all from the same position.

    Passing precomputed ``layouts`` from ``horizon.compute_scene_layouts`` saves a pass over the boxes.
    """

    _SIZES = ("sum(count) AS left_rows", "1L AS right_rows", "max(count) AS stack")

    def __init__(
        self,
        boxes: DataFrame,
        position: Position,
        layouts: DataFrame | None = None,
        tallied: bool = False,
    ):
        self.position, self.layouts = position, layouts
        viewers = with_viewer(boxes.select("scene_id").distinct(), position)
        super().__init__(boxes, viewers, ["scene_id"], tallied=tallied)

    def _scene_sizes(self) -> DataFrame:
        shape_counts = (
            self.boxes.selectExpr("scene_id", _SHAPE_HASH)
            .groupBy("scene_id", "shape")
            .count()
        )
        scene_sizes = aggregate(shape_counts, self.scene, *self._SIZES)
        # The sizes are used twice, and over a cached input Spark would repeat their shuffle rather than reuse the exchange.
        return checkpoint(scene_sizes) if self.boxes.is_cached else scene_sizes

    def all_pairs(self) -> DataFrame:
        return with_viewer(self.boxes, self.position)

    def _pair_kept_boxes(self, viewers: DataFrame | None) -> DataFrame:
        return (
            with_viewer(self.thinned.kept, self.position)
            if viewers is None
            else super()._pair_kept_boxes(viewers)
        )


class ChecksummedViews(ViewsFromPosition):
    """Views from one position that compute ``pair_count`` and an order-independent ``checksum`` of the boxes in one pass."""

    _TOTALS = (*Views._TOTALS, "string(sum(hashes)) AS checksum")

    def __init__(self, boxes: DataFrame, position: Position):
        super().__init__(boxes, position, tallied=True)
        self.checksum = self._totals["checksum"]

    def _scene_sizes(self) -> DataFrame:
        agg_exprs = "count(*) AS count", f"{checksum(self.boxes.columns)} AS hashes"
        shape_stats = aggregate(
            self.boxes.selectExpr("*", _SHAPE_HASH), ["scene_id", "shape"], *agg_exprs
        )
        return aggregate(shape_stats, self.scene, *self._SIZES, "sum(hashes) AS hashes")
