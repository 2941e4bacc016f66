"""Transformations on the typed rows of exported reports, identified by ``file_id`` and ``line_no``."""

from pyspark.sql import DataFrame

from sightline.functions import faces as fx
from sightline.functions.faces import AXES, BOX_COORDINATES, CORNER_COLUMNS
from sightline.functions.numbers import filled, first_matching_label
from sightline.operators.crowds import Sectors
from sightline.operators.faces import measure_quads
from sightline.operators.frames import aggregate
from sightline.operators.horizon import distance_band, band_scale, sweep_horizon
from sightline.operators.line_of_sight import BLOCKER_METRICS, find_unoccluded_quads
from sightline.operators.numbering import with_row_number
from sightline.operators.piles import collapse_duplicates
from sightline.operators.sectors import explode_to_sectors, count_sectors, sector_index
from sightline.operators.skew import LookupTable, join_group_attributes
from sightline.operators.visibility import REPORT_COLUMNS, VIEWER_COLUMNS
from sightline.scratch import checkpoint, checkpoint_with_aggregates
from sightline.settings import SECTOR_BOXES

# Sectors of a uniformly distributed scene hold up to this many faces, and are too numerous to benefit from cells.
_TYPICAL_FACES_PER_SECTOR = "20 * sqrt(max(view_size))"


def distinct_faces(rows: DataFrame) -> DataFrame:
    """Deduplicate each file's rows on all report columns, keeping the first ``line_no``."""
    return aggregate(
        rows,
        ["file_id", *REPORT_COLUMNS],
        "min(line_no) AS line_no",
        "count(*) AS line_count",
    )


def canonicalize_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate each file's rows and assign ``row_no``, ordered by box, face and viewer position."""
    nulls_last = [
        key for column in VIEWER_COLUMNS for key in (f"isnull({column})", column)
    ]
    numbered = with_row_number(
        checkpoint(distinct_faces(rows)),
        ["file_id"],
        ["box_id", "face", *nulls_last, "line_no"],
        "row_no",
    )
    return numbered.selectExpr("file_id", "row_no", *REPORT_COLUMNS)


def _innermost_corner_value(coordinate: str) -> str:
    """Return an aggregate for the innermost of the corner values that should equal the given box coordinate."""
    axis = coordinate[0]
    sql_func = "greatest" if coordinate.endswith("min") else "least"

    def innermost_for_face(face_no: int) -> str:
        columns = [
            f"{axis}{n}"
            for n in (1, 2, 3, 4)
            if fx.corner_source_column(face_no, n, axis) == coordinate
        ]
        return f"{sql_func}({', '.join(columns)})" if columns else "NULL"

    return f"{'max' if sql_func == 'greatest' else 'min'}({fx.switch_on_face(innermost_for_face)})"


def recover_boxes(rows: DataFrame) -> DataFrame:
    """Compute the bounding box per file and ``box_id``, and flag whether the rows are exactly its faces.

    They are consistent if even the innermost corner value for each coordinate equals the recovered bound,
    so a single aggregation is enough and the rows are not scanned again.
    """
    bound_templates = {
        "min": "min(least({0}1, {0}2, {0}3, {0}4))",
        "max": "max(greatest({0}1, {0}2, {0}3, {0}4))",
    }
    boxes = aggregate(
        rows.selectExpr("*", f"{fx.face_number()} AS face_no"),
        ["file_id", "box_id"],
        *(
            f"{bound_templates[name[2:]].format(name[0])} AS {name}"
            for name in BOX_COORDINATES
        ),
        *(
            f"{_innermost_corner_value(name)} AS claimed_{name}"
            for name in BOX_COORDINATES
        ),
        f"coalesce(bit_count({fx.face_mask_agg()}), 0) AS faces",
        f"bool_and({filled('face_no', *CORNER_COLUMNS)}) AS complete",
    )
    bounds_match = " AND ".join(
        f"claimed_{name} <=> {name}" for name in BOX_COORDINATES
    )
    return boxes.selectExpr(
        "file_id",
        "box_id",
        *BOX_COORDINATES,
        "faces",
        f"faces = 6 AND complete AND {bounds_match} AS consistent",
    )


def _filter_visible_by_line_of_sight(complete_rows: DataFrame) -> DataFrame:
    """Return the rows visible by line of sight, with the horizon rule's result in ``horizon_hidden``."""
    position_keys = ["file_id", *AXES]
    view_keys = ["view_no"]
    quads = measure_quads(complete_rows)
    view_stats = count_sectors(
        quads,
        position_keys,
        "1",
        "try_divide(1, stddev_pop(log2(dist_sq))) AS remoteness",
    )
    scale_expr = band_scale(complete_rows, "view_size / 6", "remoteness")
    views = view_stats.selectExpr(
        "*", "monotonically_increasing_id() AS view_no", f"{scale_expr} AS band_scale"
    )
    views, view_count, max_view_size = checkpoint_with_aggregates(
        views, "count(*)", "coalesce(max(view_size), 0)"
    )
    quads = LookupTable(views, view_count).onto(quads, position_keys)
    swept = sweep_horizon(
        quads.selectExpr(
            "*", f"{distance_band('dist_sq')} AS band", f"{sector_index()} AS sector"
        ),
        view_keys,
    )
    targets = swept.selectExpr(
        *(
            "file_id",
            "line_no",
            "copies",
            "horizon_hidden",
            *view_keys,
            "sector",
            "dx",
            "dy",
            "dz",
            "dist_sq",
            "steepness",
        ),
        f"coalesce({fx.face_number()}, 0) AS face_no",
    )
    # Quads with identical metrics occlude the same faces, whichever box they belong to, so treat them as one box.
    distinct_blockers = quads.selectExpr(
        *view_keys, "sectors", "view_size", *BLOCKER_METRICS
    ).distinct()
    footprints = explode_to_sectors(
        distinct_blockers.selectExpr(
            "*", f"xxhash64({', '.join(BLOCKER_METRICS)}) AS box_id"
        )
    )
    unoccluded = find_unoccluded_quads(
        targets,
        Sectors(
            footprints,
            view_keys,
            max_view_size > SECTOR_BOXES.of(complete_rows),
            _TYPICAL_FACES_PER_SECTOR,
        ),
    )
    return unoccluded.selectExpr("file_id", "line_no", "horizon_hidden")


def recompute_visibility(rows: DataFrame) -> DataFrame:
    """Add ``visible_los`` and ``visible_both``, treating rows with the same file and viewer position as a scene.

    ``rows`` is read several times, so checkpoint it first.
    """
    is_complete = filled(*CORNER_COLUMNS, *VIEWER_COLUMNS)
    complete_rows = rows.filter(is_complete).selectExpr(
        "*", *(f"viewer_{axis} AS {axis}" for axis in AXES)
    )
    deduplicated = collapse_duplicates(
        complete_rows, ["file_id"], [*AXES, "box_id", *CORNER_COLUMNS], "line_no"
    )
    unoccluded = deduplicated.restore(
        _filter_visible_by_line_of_sight(deduplicated.kept)
    )
    return rows.join(
        unoccluded.hint("merge"), ["file_id", "line_no"], "left"
    ).selectExpr(
        *rows.columns,
        f"horizon_hidden <=> false OR NOT {is_complete} AS visible_both",
        f"horizon_hidden IS NOT NULL OR NOT {is_complete} AS visible_los",
    )


def diff_consecutive_exports(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Return the faces that changed between consecutive timestamped exports of each model."""
    faces = checkpoint(
        aggregate(rows, ["file_id", "box_id", "face"], "bool_or(visible) AS visible")
    )
    dated_files = files.filter("exported_at IS NOT NULL").join(
        faces.select("file_id").distinct(), "file_id", "left_semi"
    )
    exports = checkpoint(
        with_row_number(
            checkpoint(dated_files),
            ["model_id"],
            ["exported_at", "file_id"],
            "export_no",
        )
    )
    previous_exports = exports.selectExpr(
        "model_id", "export_no + 1 AS export_no", "file_id AS previous_file_id"
    )
    export_pairs = exports.join(previous_exports, ["model_id", "export_no"]).selectExpr(
        "model_id", "file_id", "previous_file_id"
    )
    pair_sources = export_pairs.selectExpr(
        "*", "explode(array(file_id, previous_file_id)) AS source"
    )
    compared = aggregate(
        join_group_attributes(
            faces.withColumnRenamed("file_id", "source"), pair_sources, ["source"]
        ),
        [*export_pairs.columns, "box_id", "face"],
        "bool_or(IF(source = file_id, visible, NULL)) AS now",
        "bool_or(IF(source = file_id, NULL, visible)) AS before",
    )
    change_type_expr = first_matching_label(
        {
            "added": "before IS NULL",
            "removed": "now IS NULL",
            "revealed": "now > before",
            "hidden": "now < before",
        }
    )
    return compared.filter("NOT now <=> before").selectExpr(
        *export_pairs.columns, "box_id", "face", f"{change_type_expr} AS change_type"
    )
