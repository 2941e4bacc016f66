"""Predict the height of a box from neighbouring boxes."""

from pyspark.sql import DataFrame

from sightline.functions.numbers import finite, literal
from sightline.operators.frames import aggregate
from sightline.operators.skew import join_group_attributes

# Pseudo-count given to the coarser estimate when it is blended with a finer-grained one.
_PRIOR_WEIGHT = 1.5

# Quantize heights to 8 significant bits, so the exact median of any group needs only a small histogram.
_QUANTIZED_HEIGHT_EXPRS = (
    f"{finite('z_max - z_min')} AS exact_height",
    "pow(2, floor(log2(exact_height + 1e-9D)) - 7) AS unit",
    "rint(exact_height / unit) * unit AS height",
)


def predict_top_heights(
    boxes_df: DataFrame, examples_df: DataFrame, block_size: float = 8.0
) -> DataFrame:
    """Add ``predicted_z_max`` to boxes, using only the heights in ``examples_df``.

    The estimate starts at the global median height and is blended with the medians of the box's scene,
    district and block in turn, each weighted by its example count. Ground-level and elevated boxes
    are grouped separately.
    """
    location_exprs = ["sign(z_min) AS footing"] + [
        f"floor(({axis}_min + {axis}_max) / 2 / {literal(cell_size)}) AS {level}_{axis}"
        for level, cell_size in (("district", 4 * block_size), ("block", block_size))
        for axis in "xy"
    ]
    heights_df = examples_df.selectExpr(
        "scene_id", *location_exprs, *_QUANTIZED_HEIGHT_EXPRS
    )
    global_median = heights_df.selectExpr("coalesce(median(height), 0D)").first()[0]
    estimates_df = boxes_df.selectExpr(
        "*", *location_exprs, f"{literal(global_median)} AS estimate"
    )
    for cell_keys in ([], ["district_x", "district_y"], ["block_x", "block_y"]):
        group_keys = ["scene_id", "footing", *cell_keys]
        medians_df = aggregate(
            heights_df,
            group_keys,
            "median(height) AS typical",
            "count(height) AS support",
        )
        blend_expr = f"coalesce((typical * support + estimate * {_PRIOR_WEIGHT}) / (support + {_PRIOR_WEIGHT}), estimate)"
        estimates_df = join_group_attributes(
            estimates_df, medians_df, group_keys, "left"
        ).selectExpr(
            "* EXCEPT (estimate, typical, support)", f"{blend_expr} AS estimate"
        )
    return estimates_df.selectExpr(
        *boxes_df.columns,
        f"coalesce({finite('z_min + estimate')}, z_min) AS predicted_z_max",
    )
