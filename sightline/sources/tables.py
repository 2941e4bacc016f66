"""Input table schemas, and readers that normalize the tables for the operators."""

from pyspark.sql import DataFrame, SparkSession

from sightline.functions.faces import AXES, BOX_COORDINATES
from sightline.functions.numbers import checksum, finite


def _columns_ddl(names: tuple[str, ...], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


_BOX_DDL = _columns_ddl(BOX_COORDINATES, "DOUBLE")
_EYE_DDL = _columns_ddl(AXES, "DOUBLE")

SCHEMAS = {
    "scenes": "scene_id BIGINT, scene_name STRING, kind STRING",
    "boxes": f"id BIGINT, scene_id BIGINT, {_BOX_DDL}",
    "viewers": f"id BIGINT, scene_id BIGINT, {_EYE_DDL}",
    "view_runs": (
        "run_id BIGINT, scene_id BIGINT, rule_set STRING,"
        " viewer_x STRING, viewer_y STRING, viewer_z STRING, requested_at TIMESTAMP"
    ),
    "box_uploads": (
        "upload_id BIGINT, row_no BIGINT, scene_id BIGINT,"
        f" {_columns_ddl(BOX_COORDINATES, 'STRING')}, uploaded_at TIMESTAMP"
    ),
    "box_edits": (
        f"edit_id BIGINT, box_id BIGINT, scene_id BIGINT, op STRING, {_BOX_DDL},"
        " edited_at TIMESTAMP, received_at TIMESTAMP"
    ),
    "track_points": (
        f"point_id BIGINT, track_id BIGINT, scene_id BIGINT, {_EYE_DDL},"
        " recorded_at TIMESTAMP, received_at TIMESTAMP"
    ),
    "sight_checks": f"check_id BIGINT, box_id BIGINT, face STRING, {_EYE_DDL}, checked_at TIMESTAMP, seen BOOLEAN",
    "report_files": "file_id BIGINT, model_id BIGINT, file_name STRING, exported_at TIMESTAMP",
    "report_lines": "file_id BIGINT, line_no BIGINT, line_text STRING",
}

FINITE_BOX_COLUMNS = tuple(f"{finite(name)} AS {name}" for name in BOX_COORDINATES)
FINITE_EYE_COLUMNS = tuple(f"{finite(axis)} AS {axis}" for axis in AXES)


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table, which is either a single Parquet file or a directory of them."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def validate_schema(spark: SparkSession, data_dir: str, table_name: str) -> None:
    """Raise if a declared column is missing or has the wrong type. A missing column would be read as all nulls."""
    actual_dtypes = set(spark.read.parquet(table_path(data_dir, table_name)).dtypes)
    missing_columns = [
        " ".join(column)
        for column in read_table(spark, data_dir, table_name).dtypes
        if column not in actual_dtypes
    ]
    if missing_columns:
        raise ValueError(
            f"Table {table_name} lacks the declared columns: {', '.join(missing_columns)}."
        )


def tidy_boxes(boxes: DataFrame) -> DataFrame:
    """Normalize boxes for the operators: rename ``id`` to ``box_id`` and set non-finite coordinates to null."""
    return boxes.selectExpr("id AS box_id", "scene_id", *FINITE_BOX_COLUMNS)


def tidy_viewers(viewers: DataFrame) -> DataFrame:
    """Normalize viewers for the operators: rename ``id`` to ``viewer_id`` and set non-finite coordinates to null."""
    return viewers.selectExpr("id AS viewer_id", "scene_id", *FINITE_EYE_COLUMNS)


def clean_points(points: DataFrame) -> DataFrame:
    """Normalize track points, setting non-finite coordinates to null."""
    return points.selectExpr(
        "point_id", "track_id", "scene_id", *FINITE_EYE_COLUMNS, "recorded_at"
    )


def compute_table_checksum(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Compute an order-independent checksum of a table's rows, so a resumed job can detect changed input."""
    df = read_table(spark, data_dir, table_name)
    return str(df.selectExpr(checksum(df.columns)).first()[0])


def scene_filter(scene_id: int | None) -> str:
    """Return a SQL predicate that matches one scene, or all scenes if ``scene_id`` is None."""
    return "true" if scene_id is None else f"scene_id = {int(scene_id)}"


def read_boxes(
    spark: SparkSession, data_dir: str, scene_id: int | None = None
) -> DataFrame:
    """Read normalized boxes, optionally filtered to one scene."""
    return tidy_boxes(
        read_table(spark, data_dir, "boxes").filter(scene_filter(scene_id))
    )


def read_viewers(
    spark: SparkSession, data_dir: str, scene_id: int | None = None
) -> DataFrame:
    """Read normalized viewers, optionally filtered to one scene."""
    return tidy_viewers(
        read_table(spark, data_dir, "viewers").filter(scene_filter(scene_id))
    )


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read normalized track points, deduplicating redelivered records."""
    return clean_points(read_table(spark, data_dir, "track_points")).distinct()


def read_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sight checks, setting non-finite coordinates to null and deduplicating redelivered records."""
    checks = read_table(spark, data_dir, "sight_checks")
    return checks.selectExpr(
        "check_id", "box_id", "face", *FINITE_EYE_COLUMNS, "checked_at", "seen"
    ).distinct()
