"""Per-scene k-means clustering of eye positions, run for all scenes at once.

Centres are initialized with k-means++ (Arthur and Vassilvitskii, 2007) and refined by Lloyd iterations. Both are
ordinary aggregations over all positions, and a scene is excluded from further iterations once it converges.
"""

from pyspark.sql import DataFrame

from sightline.functions.faces import AXES
from sightline.operators.frames import aggregate, union
from sightline.operators.skew import LookupTable, join_group_attributes
from sightline.scratch import checkpoint, checkpoint_with_aggregates

# A scene has converged once updating its centres would reduce its cost by less than this fraction.
_CONVERGENCE_TOLERANCE = 0.005

_SQUARED_DISTANCE = " + ".join(f"pow({axis} - c.{axis}, 2)" for axis in AXES)
# Break ties by position rather than index, so reordering the centres does not change cluster assignments.
_NEAREST_CENTRE = f"array_min(transform(centres, (c, no) -> struct({_SQUARED_DISTANCE} AS cost, c AS centre, no)))"


def _weighted_sample_agg(weight_expr: str, seed: int) -> str:
    """Build an aggregate that samples one position in proportion to its weight, using exponential random keys."""
    uniform = f"(pmod(xxhash64(x, y, z, {seed}), 1000000000000) + 0.5D) / 1e12D"
    return f"array(max_by(struct(x, y, z), struct({weight_expr} / -ln({uniform}), x, y, z)))"


def _init_centres(positions_df: DataFrame, k: int) -> LookupTable:
    """Sample each successive centre from all positions, weighted by squared distance to the nearest existing centre."""
    centres = LookupTable(
        aggregate(
            positions_df,
            ["scene_id"],
            f"{_weighted_sample_agg('weight', 0)} AS centres",
        )
    )
    for seed in range(1, k):
        weighted_df = centres.onto(positions_df, ["scene_id"]).selectExpr(
            "*", f"weight * {_NEAREST_CENTRE}.cost AS odds"
        )
        sampled_df = aggregate(
            weighted_df,
            ["scene_id", "centres"],
            f"{_weighted_sample_agg('odds', seed)} AS drawn",
        )
        centres = LookupTable(
            checkpoint(
                sampled_df.selectExpr(
                    "scene_id", "array_union(centres, drawn) AS centres"
                )
            ),
            centres.rows,
        )
    return centres


def _run_lloyd_iteration(
    positions_df: DataFrame, centres: LookupTable, k: int
) -> DataFrame:
    """Return each scene's non-empty ``centres``, convergence flag (``settled``) and updated centres (``moved``).

    A scene with fewer than ``k`` centres gets a new one at the position farthest from its nearest centre.
    """
    clusters_df = aggregate(
        centres.onto(positions_df, ["scene_id"]).selectExpr(
            *positions_df.columns, f"inline(array({_NEAREST_CENTRE}))"
        ),
        ["scene_id", "centre"],
        "sum(weight) AS size",
        "sum(weight * cost) AS cost",
        "max(struct(cost, struct(x, y, z) AS position)) AS worst",
        *(f"sum(weight * ({a} - centre.{a})) / sum(weight) AS shift_{a}" for a in AXES),
    )
    cost_reduction = (
        "size * (" + " + ".join(f"pow(shift_{axis}, 2)" for axis in AXES) + ")"
    )
    scenes_df = aggregate(
        clusters_df,
        ["scene_id"],
        "sort_array(collect_list(centre)) AS centres",
        f"sort_array(collect_list(struct({', '.join(f'centre.{a} + shift_{a} AS {a}' for a in AXES)}))) AS means",
        f"sum({cost_reduction}) <= {_CONVERGENCE_TOLERANCE}D * sum(cost) + 1e-7D AS is_steady",
        "max(worst) AS worst",
    )
    return scenes_df.selectExpr(
        "scene_id",
        "centres",
        f"size(centres) < {int(k)} AND worst.cost > 0 AS is_short",
        "(is_steady OR means = centres) AND NOT is_short AS settled",
        "IF(is_short, array_append(means, worst.position), means) AS moved",
    )


def typical_viewpoints(points_df: DataFrame, k: int) -> DataFrame:
    """Cluster each scene's points into ``k`` ``centres``, or one per distinct position if there are fewer.

    Points must have non-null coordinates.
    """
    positions_df = checkpoint(
        aggregate(points_df, ["scene_id", *AXES], "double(count(*)) AS weight")
    )
    centres = _init_centres(positions_df, k)
    converged_dfs = []
    while True:
        scenes_df, unconverged_count = checkpoint_with_aggregates(
            _run_lloyd_iteration(positions_df, centres, k), "count_if(NOT settled)"
        )
        converged_dfs.append(
            scenes_df.filter("settled").selectExpr("scene_id", "centres")
        )
        if not unconverged_count:
            return union(converged_dfs)
        centres = LookupTable(
            scenes_df.filter("NOT settled").selectExpr("scene_id", "moved AS centres"),
            unconverged_count,
        )


def with_nearest_viewpoint(points_df: DataFrame, centres_df: DataFrame) -> DataFrame:
    """Add the ``viewpoint_no`` and position ``view_x, view_y, view_z`` of each point's nearest centre."""
    nearest_df = join_group_attributes(points_df, centres_df, ["scene_id"]).selectExpr(
        *points_df.columns, f"inline(array({_NEAREST_CENTRE}))"
    )
    return nearest_df.selectExpr(
        *points_df.columns,
        "no + 1 AS viewpoint_no",
        *(f"centre.{a} AS view_{a}" for a in AXES),
    )
