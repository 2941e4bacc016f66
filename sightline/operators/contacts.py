"""Spatial relations of solid boxes: contact, overlap, face coverage and ground coverage."""

from pyspark.sql import DataFrame

from sightline.functions import faces as fx
from sightline.functions.faces import AXES, BOX_COORDINATES
from sightline.functions.numbers import first_matching_label, literal
from sightline.operators.box_index import BoxIndex
from sightline.operators.faces import explode_faces
from sightline.operators.frames import aggregate, repartition_by_keys
from sightline.operators.graphs import connected_components
from sightline.operators.skew import join_group_attributes
from sightline.scratch import checkpoint

_CELLS_PER_BLOCK = 64
_TILES_PER_DISTRICT = 256


def find_touching_pairs(index: BoxIndex) -> DataFrame:
    """Join each indexed box to every other box that it touches or overlaps, whose columns are named ``other_*``."""
    other_columns = (
        f"{column} AS other_{column}" for column in ("box_id", *BOX_COORDINATES)
    )
    touches = " AND ".join(
        f"{a}_lo <= other_{a}_max AND other_{a}_min <= {a}_hi" for a in AXES
    )
    pairs = index.search(
        index.thinned.kept.selectExpr("scene_id", *other_columns),
        "other_box_id",
        touches,
    )
    return pairs.filter("box_id <> other_box_id")


def _contains(
    outer_prefix: str, inner_prefix: str, axes: tuple[str, ...] = AXES
) -> str:
    return " AND ".join(
        f"{outer_prefix}{a}_min <= {inner_prefix}{a}_min AND {inner_prefix}{a}_max <= {outer_prefix}{a}_max"
        for a in axes
    )


def overlaps(solids: DataFrame) -> DataFrame:
    """Return the pairs of overlapping boxes, with their intersection ``volume`` and containment ``relation``."""
    overlap_lengths = [
        f"(least({a}_max, other_{a}_max) - greatest({a}_min, other_{a}_min))"
        for a in AXES
    ]
    a_contains_b = _contains("", "other_")
    b_contains_a = _contains("other_", "")
    relation = first_matching_label(
        {
            "equal": f"{a_contains_b} AND {b_contains_a}",
            "a_contains_b": a_contains_b,
            "b_contains_a": b_contains_a,
            "partial": "true",
        }
    )
    pairs = find_touching_pairs(BoxIndex(solids, thin=False)).filter(
        "box_id < other_box_id"
    )
    return pairs.filter(f"least({', '.join(overlap_lengths)}) > 0").selectExpr(
        "scene_id",
        "box_id AS box_a",
        "other_box_id AS box_b",
        f"{' * '.join(overlap_lengths)} AS volume",
        f"{relation} AS relation",
    )


def _covered_by_other(face_no: int) -> str:
    axis, plane = fx.face_plane(face_no)
    lower_op, upper_op = ("<=", "<") if plane.endswith("max") else ("<", "<=")
    straddles_plane = (
        f"other_{axis}_min {lower_op} {plane} AND {plane} {upper_op} other_{axis}_max"
    )
    return (
        f"({straddles_plane} AND {_contains('other_', '', fx.in_plane_axes(face_no))})"
    )


def covered_faces(solids: DataFrame) -> DataFrame:
    """Return the faces that a single other box fully covers from outside, with the lowest id among such boxes."""
    index = BoxIndex(solids)
    covered = explode_faces(find_touching_pairs(index)).filter(
        fx.switch_on_face(_covered_by_other)
    )
    return index.thinned.restore(
        aggregate(
            covered,
            ["scene_id", "box_id", "face_no"],
            "min(other_box_id) AS cover_box_id",
        )
    )


def find_connected_groups(solids: DataFrame) -> DataFrame:
    """Return each box with the ``group_id`` and ``group_size`` of its connected component of touching boxes."""
    index = BoxIndex(solids)
    pairs = find_touching_pairs(index).filter("box_id < other_box_id")
    partition_key = f"xxhash64(scene_id, tile DIV {_TILES_PER_DISTRICT}) AS district"
    edges = pairs.selectExpr("box_id AS a", "other_box_id AS b", partition_key)
    components = connected_components(
        repartition_by_keys(edges, "district").sortWithinPartitions("district")
    )
    labelled = index.thinned.kept.join(
        components.withColumnRenamed("node", "box_id"), "box_id", "left"
    )
    members = checkpoint(
        labelled.selectExpr(
            "scene_id", "box_id", "copies", "coalesce(component, box_id) AS group_id"
        )
    )
    group_sizes = aggregate(members, ["group_id"], "sum(copies) AS group_size")
    with_sizes = join_group_attributes(members, group_sizes, ["group_id"]).selectExpr(
        "scene_id", "box_id", "group_id", "group_size"
    )
    return index.thinned.restore(with_sizes)


def explode_ground_cells(solids: DataFrame, cell_size: float) -> DataFrame:
    """Explode each box into the square ground cells, ``cell_x`` and ``cell_y``, that its footprint overlaps.

    Boxes are first split into blocks of cells, so that exploding a very large box is spread across tasks.
    """
    size_sql = literal(cell_size)
    cells = solids
    for axis in "xy":
        first_cell = f"floor({axis}_min / {size_sql})"
        last_cell = f"ceil({axis}_max / {size_sql}) - 1"
        block_starts = f"explode(sequence({first_cell}, {last_cell}, {_CELLS_PER_BLOCK})) AS block_{axis}"
        cells = cells.selectExpr("*", f"{last_cell} AS last_{axis}", block_starts)
    cells = repartition_by_keys(cells, "box_id", "block_x", "block_y")
    for axis in "xy":
        block_end = f"least(block_{axis} + {_CELLS_PER_BLOCK - 1}, last_{axis})"
        cells = cells.selectExpr(
            "*", f"explode(sequence(block_{axis}, {block_end})) AS cell_{axis}"
        )
    return cells.selectExpr(*solids.columns, "cell_x", "cell_y")
