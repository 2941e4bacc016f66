"""Input loaders and output columns shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from sightline.functions.faces import AXES, face_name
from sightline.functions.sight import steepness_to_angle
from sightline.operators.faces import Position
from sightline.operators.frames import aggregate
from sightline.operators.views import Views
from sightline.operators.visibility import order_report
from sightline.settings import PLAIN_REPORT_ROWS, tune_shuffle_partitions
from sightline.sources import report_csv
from sightline.sources.store import GZIP_OPTIONS, Output
from sightline.sources.tables import read_boxes, read_table, read_viewers

# Default viewer position, as (x, y, z).
DEFAULT_POSITION: Position = (3.0, 3.0, 5.0)

FACE_NAME_COLUMN = f"{face_name()} AS face"
DISTANCE_AND_ANGLE = (
    "sqrt(dist_sq) AS distance_2d",
    f"{steepness_to_angle('steepness')} AS angle",
)


def load_stored_boxes(
    spark: SparkSession, data_dir: str, scene_id: int | None = None
) -> DataFrame:
    """Read the boxes and tune shuffle partitions to their row count, for stages that run before ``Views`` profiles them."""
    boxes = read_boxes(spark, data_dir, scene_id)
    tune_shuffle_partitions(boxes, boxes.count())
    return boxes


def load_stored_views(spark: SparkSession, data_dir: str) -> Views:
    """Load one view per stored viewer."""
    return Views(load_stored_boxes(spark, data_dir), read_viewers(spark, data_dir))


def load_distinct_views(
    spark: SparkSession,
    data_dir: str,
    scene_id: int | None = None,
    tallied: bool = False,
) -> Views:
    """Load one view per distinct scene and viewer position, keyed by the smallest viewer id at that position."""
    positions = aggregate(
        read_viewers(spark, data_dir, scene_id),
        ["scene_id", *AXES],
        "min(viewer_id) AS viewer_id",
    )
    return Views(
        load_stored_boxes(spark, data_dir, scene_id), positions, tallied=tallied
    )


def write_report(
    out: Output,
    marked_pairs: DataFrame,
    pair_count: int,
    *leading_columns: str,
    several_eyes: bool = False,
    metadata: dict | None = None,
) -> None:
    """Overwrite the CSV ``report`` with the output of ``order_report``, gzip-compressed if it is large.

    The CSV repeats each box coordinate twelve times per viewer, so it is far larger than the rest of a job's data.
    """
    options = (
        GZIP_OPTIONS if 6 * pair_count > PLAIN_REPORT_ROWS.of(marked_pairs) else {}
    )
    out.csv("report").replace(
        order_report(
            marked_pairs, pair_count, *leading_columns, several_eyes=several_eyes
        ),
        metadata,
        **options,
    )


def with_scene_kind(scene_rows: DataFrame, data_dir: str) -> DataFrame:
    """Add the scene's ``kind``, trimmed and lowercased, or "unknown" if missing. Expects few rows per scene."""
    joined = scene_rows.join(
        read_table(scene_rows.sparkSession, data_dir, "scenes"), "scene_id", "left"
    )
    return joined.selectExpr(
        *scene_rows.columns,
        "coalesce(nullif(lower(trim(kind)), ''), 'unknown') AS kind",
    )


def report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all exported reports and return the valid lines as typed rows."""
    return report_csv.accepted(
        report_csv.parse_reports(read_table(spark, data_dir, "report_lines"))
    )
