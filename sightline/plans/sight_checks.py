"""Jobs that process sight checks: visibility queries for a single face from a single position."""

from pyspark.sql import DataFrame, SparkSession

from sightline.functions.faces import face_name
from sightline.operators import checks
from sightline.operators.box_index import BoxIndex
from sightline.operators.faces import solid_boxes
from sightline.scratch import checkpoint
from sightline.sources.tables import read_boxes, read_checks

_CHECK = ("check_id", "box_id", "face")


def _load_checks_and_box_index(
    spark: SparkSession, data_dir: str, boxes: DataFrame
) -> tuple[DataFrame, BoxIndex]:
    return checkpoint(
        checks.usable_checks(read_checks(spark, data_dir), boxes)
    ), BoxIndex(boxes)


def sight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a segment from the eye to the face centre for each check, with a status explaining unusable checks."""
    return checks.build_sight_lines(
        read_checks(spark, data_dir), read_boxes(spark, data_dir)
    )


def sight_line_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each check's sight line to every face whose footprint it crosses or touches."""
    valid_checks, index = _load_checks_and_box_index(
        spark, data_dir, read_boxes(spark, data_dir)
    )
    hits = index.thinned.restore(
        checks.find_footprint_crossings(valid_checks, index).selectExpr(
            "check_id", "box_id", "face_no"
        )
    )
    return hits.selectExpr(
        "check_id", "box_id AS hit_box_id", f"{face_name()} AS hit_face"
    )


def answer_sight_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every usable check under both rules and compare the result with the human label."""
    return checks.with_hidden_flags(
        *_load_checks_and_box_index(spark, data_dir, read_boxes(spark, data_dir))
    ).selectExpr(
        *_CHECK,
        "horizon_hidden",
        "los_hidden",
        "NOT (horizon_hidden OR los_hidden) AS visible",
        "visible = seen AS agrees",
    )


def lowest_clear_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum eye height at which each check's target is visible under the line-of-sight rule."""
    valid_checks, index = _load_checks_and_box_index(
        spark, data_dir, read_boxes(spark, data_dir)
    )
    return checks.with_clear_height(valid_checks, index).selectExpr(*_CHECK, "clear_z")


def visible_area_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the visible fraction of the area of each checked face of a solid box."""
    valid_checks, index = _load_checks_and_box_index(
        spark, data_dir, solid_boxes(read_boxes(spark, data_dir))
    )
    return checks.with_area_fraction(valid_checks, index).selectExpr(
        *_CHECK, "facing", "area_fraction"
    )
