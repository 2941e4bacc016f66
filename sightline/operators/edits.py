"""Apply a change feed of box inserts, updates and deletes with last-write-wins semantics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from sightline.functions.faces import BOX_COORDINATES
from sightline.functions.numbers import finite, first_matching_label
from sightline.operators.frames import over_clause, top_n_per_group
from sightline.operators.numbering import with_row_number
from sightline.scratch import checkpoint
from sightline.settings import HOT_GROUP_ROWS

# Sentinel timestamps, in microseconds, for an unbounded start and an unbounded end.
ALWAYS = f"{-(2**63) + 1}L"
NEVER = f"{2**63 - 1}L"

_REJECTION_REASON = first_matching_label(
    {
        "no_box_id": "box_id IS NULL",
        "no_time": "edited_at IS NULL",
        "unknown_op": "NOT coalesce(op IN ('insert', 'update', 'delete'), false)",
    }
)


def invalid_edits(edits: DataFrame) -> DataFrame:
    """Return the distinct edits that cannot be applied, with their rejection ``reason``."""
    return (
        edits.selectExpr("*", f"{_REJECTION_REASON} AS reason")
        .filter("reason IS NOT NULL")
        .distinct()
    )


def to_base_versions(boxes: DataFrame) -> DataFrame:
    """Convert boxes to base versions, which any edit supersedes.

    Versions record their last edit, with deletes kept as tombstones, so a late-arriving older edit cannot undo it.
    """
    return boxes.selectExpr(
        "*",
        "bigint(NULL) AS last_edit_id",
        "timestamp(NULL) AS edited_at",
        "false AS deleted",
    )


def get_latest_versions(edits: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the version produced by the latest valid edit for each ``box_id`` and any ``extra_keys``."""
    valid_edits = edits.filter(f"{_REJECTION_REASON} IS NULL")
    latest_edits = top_n_per_group(
        valid_edits, ["box_id", *extra_keys], "edited_at DESC, edit_id DESC", 1, "place"
    )
    return latest_edits.selectExpr(
        "box_id",
        "scene_id",
        *(f"{finite(name)} AS {name}" for name in BOX_COORDINATES),
        "edit_id AS last_edit_id",
        "edited_at",
        "op = 'delete' AS deleted",
    )


def keep_latest_by_key(versions: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate versions by ``keys``, keeping the most recently edited one."""
    return top_n_per_group(
        versions, keys, "edited_at DESC, last_edit_id DESC", 1, "place"
    ).drop("place")


def filter_newer_than_stored(versions: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the versions that supersede the stored ones, adding each box's ``former_scene_id`` if it had one."""
    stored_state = stored.selectExpr(
        "box_id",
        "IF(deleted, NULL, scene_id) AS former_scene_id",
        "struct(edited_at, last_edit_id) AS known",
    )
    is_newer = "known.edited_at IS NULL OR struct(edited_at, last_edit_id) > known"
    return versions.join(stored_state, "box_id", "left").filter(is_newer).drop("known")


def get_active_boxes(versions: DataFrame) -> DataFrame:
    """Return the non-deleted boxes. Expects one version per box."""
    return versions.filter("NOT deleted").selectExpr(
        "box_id", "scene_id", *BOX_COORDINATES
    )


def merge_edits(boxes: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply all valid upserts and deletes to ``boxes`` and return the resulting boxes."""
    latest_versions = get_latest_versions(edits)
    return boxes.join(latest_versions, "box_id", "left_anti").unionByName(
        get_active_boxes(latest_versions)
    )


def to_scene_changes(changes: DataFrame) -> DataFrame:
    """Convert ``filter_newer_than_stored`` rows to per-scene changes. A box is ``deleted`` in any scene it leaves."""
    moved_or_deleted = changes.filter(
        "former_scene_id IS NOT NULL AND (deleted OR former_scene_id <> scene_id)"
    )
    tombstones = moved_or_deleted.withColumns(
        {"scene_id": col("former_scene_id"), "deleted": lit(True)}
    )
    return changes.filter("NOT deleted").union(tombstones).drop("former_scene_id")


def get_affected_scenes(changes: DataFrame) -> DataFrame:
    """Return the distinct source and destination scenes of the rows from ``filter_newer_than_stored``."""
    scenes = changes.selectExpr(
        "explode(array(former_scene_id, IF(deleted, NULL, scene_id))) AS scene_id"
    )
    return scenes.filter("scene_id IS NOT NULL").distinct()


def build_version_history(boxes: DataFrame, edits: DataFrame) -> DataFrame:
    """Build each box's SCD Type 2 history, valid over ``[since, until)``. The last edit wins a timestamp tie."""
    versions = to_base_versions(boxes).unionByName(
        get_latest_versions(edits, "edited_at")
    )
    versions_with_start = checkpoint(
        versions.selectExpr("*", f"coalesce(unix_micros(edited_at), {ALWAYS}) AS since")
    )
    # Split long histories into chunks that overlap by one version, so ``lead`` finds each successor in the same chunk.
    chunk_expr, previous_chunk_expr = (
        f"({index_expr}) DIV {HOT_GROUP_ROWS.of(versions_with_start) + 1}"
        for index_expr in ("version_no", "version_no - 1")
    )
    chunked = with_row_number(
        versions_with_start, ["box_id"], ["since"], "version_no"
    ).selectExpr("*", f"explode(sequence({previous_chunk_expr}, {chunk_expr})) AS run")
    next_since = f"IF(box_id IS NULL, NULL, lead(since) {over_clause(['box_id', 'run'], 'version_no')}) AS next_since"
    return (
        chunked.selectExpr("*", next_since)
        .filter(f"NOT deleted AND run = {chunk_expr}")
        .selectExpr(
            "box_id",
            "scene_id",
            *BOX_COORDINATES,
            "last_edit_id",
            "since",
            f"coalesce(next_since, {NEVER}) AS until",
        )
    )


def validity_timestamp_exprs(prefix: str) -> list[str]:
    """Return ``since`` and ``until`` as timestamp expressions ``<prefix>_from`` and ``_until``, null if unbounded."""
    return [
        f"timestamp_micros(nullif(since, {ALWAYS})) AS {prefix}_from",
        f"timestamp_micros(nullif(until, {NEVER})) AS {prefix}_until",
    ]
