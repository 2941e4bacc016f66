"""Jobs that ingest boxes and viewers and maintain the stored box table."""

from pyspark.sql import DataFrame, SparkSession

from sightline.functions.faces import AXES, BOX_COORDINATES
from sightline.functions.numbers import filled
from sightline.operators import edits, numbering
from sightline.operators.faces import SRID, filter_located_eyes, point
from sightline.operators.frames import aggregate, union
from sightline.operators.skew import join_group_attributes
from sightline.scratch import checkpoint_with_aggregates
from sightline.sources.store import Output
from sightline.sources.tables import (
    FINITE_BOX_COLUMNS,
    FINITE_EYE_COLUMNS,
    validate_schema,
    read_boxes,
    read_table,
)
from sightline.sources.uploads import ParsedUploads

_UPLOAD_ROW = ["upload_id", "row_no"]
_STORED_COLUMNS = ("id", "scene_id", *BOX_COORDINATES, *_UPLOAD_ROW)


def find_primary_key_violations(df: DataFrame, key: str, *agg_exprs: str) -> DataFrame:
    """Return the null or duplicate values of ``key``, with their row count ``n``."""
    return aggregate(df, [key], "count(*) AS n", *agg_exprs).filter(
        f"n > 1 OR {key} IS NULL"
    )


def _uploads(spark: SparkSession, data_dir: str, out: Output) -> ParsedUploads:
    uploads = ParsedUploads(read_table(spark, data_dir, "box_uploads"))
    out.table("rejected_uploads").replace(uploads.rejected())
    return uploads


def _read_original_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    null_upload_columns = (f"bigint(NULL) AS {column}" for column in _UPLOAD_ROW)
    return read_table(spark, data_dir, "boxes").selectExpr(
        "id", "scene_id", *FINITE_BOX_COLUMNS, *null_upload_columns
    )


def _with_next_ids(new_rows: DataFrame, existing_boxes: DataFrame) -> DataFrame:
    max_id = existing_boxes.selectExpr("coalesce(max(id), 0)").first()[0]
    return numbering.assign_ids(new_rows, _UPLOAD_ROW, max_id + 1).selectExpr(
        *_STORED_COLUMNS
    )


def load_boxes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse uploaded boxes and return each row with its validation status.

    Writes the typed rows to ``boxes`` and the invalid rows, with their raw text, to ``rejected_uploads``.
    """
    out = Output(spark, out_dir)
    uploads = _uploads(spark, data_dir, out)
    out.table("boxes").replace(uploads.accepted())
    return uploads.rows.selectExpr(
        *_UPLOAD_ROW,
        "scene_id",
        *BOX_COORDINATES,
        "bad_column IS NULL AS accepted",
        "bad_column",
    )


def load_viewers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the viewers and write them to ``viewers``, each with its 3D point.

    ``same_as`` is the smallest viewer id with the same scene and position. Raises ``ValueError`` if a column is
    missing or an id is null or duplicated.
    """
    validate_schema(spark, data_dir, "viewers")
    viewers = read_table(spark, data_dir, "viewers").selectExpr(
        "id", "scene_id", *FINITE_EYE_COLUMNS
    )
    if violation := find_primary_key_violations(viewers, "id").first():
        raise ValueError(
            f"Viewer ids must be filled and unique, but {violation.n} rows have id {violation.id}."
        )
    position_key = ["scene_id", *AXES]
    canonical_ids = aggregate(
        filter_located_eyes(viewers), position_key, "min(id) AS same_as"
    )
    enriched_viewers = union(
        [
            join_group_attributes(
                filter_located_eyes(viewers), canonical_ids, position_key
            ),
            viewers.filter(f"NOT {filled(*AXES)}"),
        ]
    )
    viewers_table = Output(spark, out_dir).table("viewers")
    viewers_table.replace(
        enriched_viewers.selectExpr(
            *viewers.columns,
            "same_as IS NOT NULL AS has_point",
            f"IF(has_point, {SRID}, NULL) AS srid",
            "same_as",
            f"IF(has_point, {point(*AXES)}, NULL) AS point",
        )
    )
    return viewers_table.latest().drop("point")


def assign_ids(spark: SparkSession, data_dir: str, start: int = 1) -> DataFrame:
    """Assign sequential ids to the accepted upload rows, ordered by upload id and row number, without writing them."""
    accepted = ParsedUploads(read_table(spark, data_dir, "box_uploads")).accepted()
    return numbering.assign_ids(accepted, _UPLOAD_ROW, start).selectExpr(
        *_STORED_COLUMNS
    )


def save_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a cleaned copy of ``boxes``, sorted by scene to enable data skipping when filtering on scene."""
    boxes = read_table(spark, data_dir, "boxes").selectExpr(
        "id", "scene_id", *FINITE_BOX_COLUMNS
    )
    boxes_table = Output(spark, out_dir).table("boxes")
    boxes_table.replace(boxes.orderBy("scene_id", "id"))
    return boxes_table.latest()


def append_boxes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the accepted upload rows not yet in the stored ``boxes``, assigning the next sequential ids."""
    out = Output(spark, out_dir)
    boxes_table = out.table("boxes")
    boxes_table.append(_read_original_boxes(spark, data_dir), part=0)
    accepted = _uploads(spark, data_dir, out).accepted()
    new_rows, new_row_count = checkpoint_with_aggregates(
        accepted.join(boxes_table.all(), _UPLOAD_ROW, "left_anti"), "count(*)"
    )
    if new_row_count:
        boxes_table.append(_with_next_ids(new_rows, boxes_table.all()))
    return boxes_table.all()


def replace_scene_boxes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Atomically overwrite the stored ``boxes`` of every scene that has a newer upload."""
    out = Output(spark, out_dir)
    boxes_table = out.keyed("boxes", "scene_id")
    boxes_table.upsert(_read_original_boxes(spark, data_dir), part=0)
    existing_boxes = boxes_table.current()
    accepted = _uploads(spark, data_dir, out).accepted()
    upload_key = ["scene_id", "upload_id"]
    uploads = aggregate(accepted, upload_key, "max(uploaded_at) AS uploaded_at")
    latest_uploads = aggregate(
        uploads,
        ["scene_id"],
        "max_by(upload_id, struct(uploaded_at, upload_id)) AS upload_id",
    )
    pending_uploads = latest_uploads.join(
        existing_boxes.selectExpr(*upload_key).distinct(), upload_key, "left_anti"
    )
    new_rows, new_row_count = checkpoint_with_aggregates(
        join_group_attributes(accepted, pending_uploads, upload_key), "count(*)"
    )
    if new_row_count:
        boxes_table.upsert(_with_next_ids(new_rows, existing_boxes))
    return boxes_table.current().selectExpr(*_STORED_COLUMNS)


def merge_box_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored ``boxes``, quarantining invalid rows in ``invalid_edits``."""
    out = Output(spark, out_dir)
    change_feed = read_table(spark, data_dir, "box_edits")
    out.table("invalid_edits").replace(edits.invalid_edits(change_feed))
    boxes_table = out.keyed("boxes", "box_id")
    boxes_table.upsert(edits.to_base_versions(read_boxes(spark, data_dir)), part=0)
    changes, change_count = checkpoint_with_aggregates(
        edits.filter_newer_than_stored(
            edits.get_latest_versions(change_feed), boxes_table.current()
        ),
        "count(*)",
    )
    if change_count:
        boxes_table.upsert(changes.drop("former_scene_id"))
    return (
        boxes_table.current()
        .filter("NOT deleted")
        .selectExpr("box_id AS id", "scene_id", *BOX_COORDINATES, "last_edit_id")
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the box ids that would be null or duplicated if the pending inserts were appended as is."""
    existing_ids = read_table(spark, data_dir, "boxes").selectExpr(
        "id", "true AS stored"
    )
    inserts = (
        read_table(spark, data_dir, "box_edits")
        .filter("op = 'insert'")
        .selectExpr("edit_id", "box_id")
        .distinct()
    )
    all_ids = union(
        [existing_ids, inserts.selectExpr("box_id AS id", "false AS stored")]
    )
    return find_primary_key_violations(all_ids, "id", "bool_or(stored) AS stored")


def first_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the box with the smallest id in each scene."""
    coordinate_exprs = (
        f"min_by({column}, box_id) AS {column}" for column in BOX_COORDINATES
    )
    return aggregate(
        read_boxes(spark, data_dir),
        ["scene_id"],
        "min(box_id) AS id",
        *coordinate_exprs,
    )


def enumerate_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each scene's boxes by id, and count the paths of strictly increasing ids that reach each box.

    There are 2^(rank - 2) such paths from the first box, so only the exponent is returned.
    """
    boxes = read_boxes(spark, data_dir).selectExpr("scene_id", "box_id")
    return numbering.with_row_number(
        boxes, ["scene_id"], ["box_id"], "box_rank"
    ).selectExpr("*", "greatest(box_rank - 2, 0) AS log2_copies")
