"""Jobs that analyse scene structure independently of any viewpoint."""

from pyspark.sql import DataFrame, SparkSession

from sightline.functions.faces import AXES, BOX_COORDINATES, is_solid
from sightline.functions.numbers import filled, first_matching_label
from sightline.operators import contacts
from sightline.operators.faces import solid_boxes
from sightline.operators.frames import aggregate
from sightline.plans.common import FACE_NAME_COLUMN
from sightline.sources.tables import read_boxes, read_table, read_viewers


def scene_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each scene's data quality: box counts by validity class, bounding box and viewer counts."""
    class_conditions = {
        "incomplete": f"NOT {filled(*BOX_COORDINATES)}",
        "inverted": " OR ".join(f"{axis}_min > {axis}_max" for axis in AXES),
        "flat": f"NOT {is_solid()}",
        "solid": "true",
    }
    box_stats = aggregate(
        read_boxes(spark, data_dir).selectExpr(
            "*", f"{first_matching_label(class_conditions)} AS class"
        ),
        ["scene_id"],
        "count(*) AS box_count",
        *(f"count_if(class = '{name}') AS {name}" for name in class_conditions),
        *(
            f"{name[2:]}(IF(class = 'solid', {name}, NULL)) AS {name}"
            for name in BOX_COORDINATES
        ),
    )
    viewer_stats = aggregate(
        read_viewers(spark, data_dir),
        ["scene_id"],
        "count(*) AS viewer_count",
        f"count_if(NOT {filled(*AXES)}) AS bad_viewers",
    )
    scenes = read_table(spark, data_dir, "scenes").selectExpr(
        "scene_id", "scene_name", "true AS listed"
    )
    count_columns = ["box_count", *class_conditions, "viewer_count", "bad_viewers"]
    profile = (
        scenes.join(box_stats, "scene_id", "full")
        .join(viewer_stats, "scene_id", "full")
        .na.fill(0, count_columns)
    )
    return profile.selectExpr(
        "scene_id",
        "listed IS NOT NULL AS listed",
        "scene_name",
        *count_columns,
        *BOX_COORDINATES,
    )


def box_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of solid boxes that intersect, contain or duplicate each other."""
    return contacts.overlaps(solid_boxes(read_boxes(spark, data_dir)))


def buried_faces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find faces fully covered by a neighbouring box, which a renderer can cull."""
    covered = contacts.covered_faces(solid_boxes(read_boxes(spark, data_dir)))
    return covered.selectExpr("scene_id", "box_id", FACE_NAME_COLUMN, "cover_box_id")


def touching_box_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group touching solid boxes into connected components, such as buildings, stacks or terrain."""
    return contacts.find_connected_groups(solid_boxes(read_boxes(spark, data_dir)))


def height_grid(
    spark: SparkSession, data_dir: str, cell_size: float = 4.0
) -> DataFrame:
    """Rasterize each scene into a height map with the highest solid box over each ground cell."""
    return aggregate(
        contacts.explode_ground_cells(
            solid_boxes(read_boxes(spark, data_dir)), cell_size
        ),
        ["scene_id", "cell_x", "cell_y"],
        "count(*) AS box_count",
        "min(z_min) AS z_low",
        "max(z_max) AS z_high",
        "min_by(box_id, struct(-z_max, box_id)) AS top_box_id",
    )
