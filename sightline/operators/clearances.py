"""Compute the minimum height of sight lines over each cell of a ground grid."""

from pyspark.sql import DataFrame

from sightline.functions.faces import AXES
from sightline.functions.numbers import literal
from sightline.functions.sight import intersects_rectangle_interior
from sightline.operators.frames import aggregate, break_codegen_stage
from sightline.scratch import checkpoint
from sightline.settings import increase_shuffle_partitions, partitions

# Lines are split into segments of 2 ** 6 grid strips, so that a very long line is spread across tasks.
_SEGMENT_BITS = 6
# This many cells held by a task use about as much memory as one box row in a visibility test.
_CELLS_PER_ROW = 6


def _estimate_row_count(lines: DataFrame, size_sql: str) -> float:
    """Estimate the workload in rows, from the number of segments or of cells crossed by each viewer's lines.

    A viewer's lines cross about two cells per strip, capped at the number of cells in their bounding box.
    """
    bbox_cells = " * ".join(
        f"((greatest(max(d{a}), 0D) - least(min(d{a}), 0D)) / {size_sql} + 2)"
        for a in "xy"
    )
    per_viewer = aggregate(
        lines.selectExpr("*", f"greatest(abs(dx), abs(dy)) / {size_sql} + 1 AS strips"),
        ["scene_id", "viewer_id"],
        f"sum(1 + strips / {2**_SEGMENT_BITS}) AS stretches",
        f"least(2 * sum(strips), {bbox_cells}) AS cells",
    )
    return per_viewer.selectExpr(
        f"greatest(sum(stretches), sum(cells) / {_CELLS_PER_ROW}, 0D)"
    ).first()[0]


def _split_into_segments(lines: DataFrame, size_sql: str) -> DataFrame:
    """Split each line into segments, numbered by ``stretch``, with ``u`` as its major axis and ``v`` as its minor axis.

    Lines with similar directions share a partition, so their common cells are pre-aggregated before any shuffle.
    """
    # Among lines with the same ground projection, such as those to the floors of a tower, only the lowest matters.
    lowest_lines = checkpoint(
        aggregate(lines, ["scene_id", "viewer_id", *AXES, "dx", "dy"], "min(dz) AS dz")
    )
    increase_shuffle_partitions(
        lowest_lines, _estimate_row_count(lowest_lines, size_sql)
    )
    reoriented = lowest_lines.selectExpr(
        *("scene_id", "viewer_id", "z", "dz"),
        "abs(dy) > abs(dx) AS swapped",
        *(
            f"IF(swapped, {prefix}{b}, {prefix}{a}) AS {prefix}{name}"
            for prefix in ("", "d")
            for name, a, b in ("uxy", "vyx")
        ),
        "coalesce(try_divide(dv, du), 0D) AS slant",
        f"floor(least(u, u + du) / {size_sql}) AS first_strip",
        f"floor(greatest(u, u + du) / {size_sql}) AS last_strip",
    )
    segment_ids = f"sequence(shiftright(first_strip, {_SEGMENT_BITS}), shiftright(last_strip, {_SEGMENT_BITS}))"
    segments = reoriented.selectExpr("*", f"explode({segment_ids}) AS stretch")
    return segments.repartitionByRange(
        partitions(lines), "viewer_id", "swapped", "stretch", "slant", "du"
    )


def compute_cell_height_limits(lines: DataFrame, cell_size: float) -> DataFrame:
    """Return the minimum line height ``z_limit`` and the ``viewer_count`` for each cell whose interior a line crosses.

    ``lines`` have ``scene_id``, ``viewer_id``, an origin ``x, y, z`` and an offset ``dx, dy, dz``. Each line is traversed
    one grid strip at a time and crosses at most three cells per strip, so the cost is linear in its length in cells.
    """
    if not cell_size > 0:
        raise ValueError("cell_size must be positive.")
    size_sql = literal(cell_size)
    segment_start = f"shiftleft(stretch, {_SEGMENT_BITS})"
    strip_ids = f"sequence(greatest(first_strip, {segment_start}), least(last_strip, {segment_start} + {2**_SEGMENT_BITS - 1}))"
    strips = _split_into_segments(lines, size_sql).selectExpr(
        "*", f"explode({strip_ids}) AS cell_u"
    )
    v_mid = f"(v + slant * ((cell_u + 0.5D) * {size_sql} - u)) / {size_sql}"
    half_span = "(abs(slant) / 2 + 1e-6D)"
    candidates = strips.selectExpr(
        "*",
        f"explode(sequence(floor({v_mid} - {half_span}), floor({v_mid} + {half_span}))) AS cell_v",
    )
    cells = break_codegen_stage(candidates).selectExpr(
        "*",
        *(f"cell_{a} * {size_sql} - {a} AS {a}_low" for a in "uv"),
        *(f"(cell_{a} + 1) * {size_sql} - {a} AS {a}_high" for a in "uv"),
    )
    t_enter = ", ".join(
        f"try_divide(IF(d{a} > 0, {a}_low, {a}_high), d{a})" for a in "uv"
    )
    t_exit = ", ".join(
        f"try_divide(IF(d{a} > 0, {a}_high, {a}_low), d{a})" for a in "uv"
    )
    crossed_cells = cells.filter(
        intersects_rectangle_interior(
            *((f"d{a}", f"{a}_low", f"{a}_high") for a in "uv")
        )
    ).selectExpr(
        "scene_id",
        "viewer_id",
        "IF(swapped, cell_v, cell_u) AS cell_x",
        "IF(swapped, cell_u, cell_v) AS cell_y",
        f"z + dz * IF(dz > 0, greatest(0D, {t_enter}), least(1D, {t_exit})) AS height",
    )
    cell_keys = ["scene_id", "cell_x", "cell_y"]
    return aggregate(
        crossed_cells,
        cell_keys,
        "min(height) AS z_limit",
        "count(DISTINCT viewer_id) AS viewer_count",
    )
