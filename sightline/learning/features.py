"""Feature engineering for the visibility classifiers."""

from pyspark.sql import DataFrame

from sightline.functions import faces as fx
from sightline.functions.faces import BOTTOM, TOP
from sightline.learning.classifier import clip_features
from sightline.operators.box_index import BoxIndex
from sightline.operators.checks import with_area_fraction
from sightline.operators.faces import measured_faces, solid_boxes
from sightline.operators.frames import aggregate
from sightline.operators.skew import join_group_attributes

_DISTANCE_3D = "sqrt(dist_sq + dz * dz + 1e-6D)"

# Viewers see a face when it is oriented towards them, unoccluded, and large enough for its distance.
CHECK_FEATURES = {
    "is_facing": "facing",
    "in_view": "area_fraction",
    "any_in_view": "area_fraction > 0",
    "root_in_view": "sqrt(area_fraction)",
    "log_range": f"log1p({_DISTANCE_3D})",
    "log_area": f"log1p({fx.area()})",
    "squareness": f"{fx.signed_plane_distance()} / {_DISTANCE_3D}",
    "log_apparent_size": f"ln(1e-4D + area_fraction * {fx.area()} * {fx.signed_plane_distance()} / pow({_DISTANCE_3D}, 3))",
    "is_top": f"face_no = {TOP}",
    "is_bottom": f"face_no = {BOTTOM}",
}

# Length of the sight line below the scene's 90th-percentile roof height, in median box widths.
_LENGTH_BELOW_ROOFS = (
    "sqrt(dist_sq) / typical_side * IF(z > high_roof, "
    "least(greatest(high_roof - z - dz, 0D) / greatest(-dz, 1e-6D), 1D), 1D)"
)

# These features use only the eye, the face, its own box and scene-level statistics, never another box.
FACE_FEATURES = {
    "is_top": f"face_no = {TOP}",
    "is_bottom": f"face_no = {BOTTOM}",
    "is_facing": f"{fx.signed_plane_distance()} > 0",
    "is_under_own_top": "under_top",
    "elevation": "atan2(dz, sqrt(dist_sq))",
    "log_distance": "log1p(sqrt(dist_sq) / typical_side)",
    "face_above_roofs": "asinh((z + dz - typical_roof) / roof_spread)",
    "eye_above_roofs": "asinh((z - typical_roof) / roof_spread)",
    "log_low_stretch": f"log1p({_LENGTH_BELOW_ROOFS})",
    "log_boxes_passed": f"log1p({_LENGTH_BELOW_ROOFS} * ground_cover)",
    "log_ground_cover": "ln(ground_cover)",
}


def build_check_features(
    valid_checks_df: DataFrame, solid_index: BoxIndex
) -> DataFrame:
    """Compute ``CHECK_FEATURES`` for valid sight checks."""
    return with_area_fraction(valid_checks_df, solid_index).selectExpr(
        "check_id", "checked_at", "seen", *clip_features(CHECK_FEATURES)
    )


def _compute_scene_stats(boxes_df: DataFrame) -> DataFrame:
    """Compute per-scene statistics, using quantiles for robustness to outliers and large flat boxes."""
    quantiles_df = aggregate(
        solid_boxes(boxes_df),
        ["scene_id"],
        "count(*) AS boxes",
        "percentile_approx(z_max, array(0.5D, 0.9D), 200) AS roofs",
        "percentile_approx(sqrt((x_max - x_min) * (y_max - y_min)), 0.5D, 200) + 1e-6D AS typical_side",
        *(
            f"percentile_approx({axis}_min, array(0.25D, 0.75D), 200) AS middle_{axis}"
            for axis in "xy"
        ),
    )
    width, depth = (
        f"(2 * (middle_{axis}[1] - middle_{axis}[0]) + typical_side)" for axis in "xy"
    )
    return quantiles_df.selectExpr(
        "scene_id",
        "typical_side",
        "roofs[0] AS typical_roof",
        "roofs[1] AS high_roof",
        "roofs[1] - roofs[0] + typical_side / 10 AS roof_spread",
        f"boxes * typical_side * typical_side / ({width} * {depth}) AS ground_cover",
    )


def build_face_features(pairs_df: DataFrame, boxes_df: DataFrame) -> DataFrame:
    """Expand (box, eye) pairs into measured faces and compute their ``FACE_FEATURES``."""
    faces_df = measured_faces(
        join_group_attributes(
            pairs_df, _compute_scene_stats(boxes_df), ["scene_id"], "left"
        )
    )
    return faces_df.selectExpr(
        *pairs_df.columns, "face_no", *clip_features(FACE_FEATURES)
    )
