"""Identify the blocking faces behind the visibility results of the line-of-sight rule."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from sightline.functions.faces import (
    TOP,
    area,
    in_mask,
    has_face_and_eye_coordinates,
    face_mask_agg,
)
from sightline.operators.crowds import JoinInputs, Sectors
from sightline.operators.faces import explode_faces
from sightline.operators.frames import (
    PRECEDING_ROWS_FRAME,
    aggregate,
    over_clause,
    repartition_by_keys,
    top_n_per_group,
    union,
)
from sightline.operators.line_of_sight import (
    IS_EXPOSED,
    BLOCKER_HIDES_TARGET,
    HIDES_CELL,
    prepare_blocker_faces,
    find_unoccluded_in_sectors,
    build_face_candidate_joins,
)
from sightline.operators.sectors import (
    MAX_DIST_SQ,
    SMALL_VIEW_THRESHOLD,
    SMALL_VIEW_RESOLUTION,
    explode_boxes_to_sectors,
    get_pairs_with_sectors,
)
from sightline.operators.skew import LookupTable, join_group_attributes
from sightline.operators.slots import join_blockers
from sightline.operators.views import Views
from sightline.scratch import (
    checkpoint,
    checkpoint_with_aggregates,
    materialize_to_table,
)
from sightline.settings import SECTOR_BOXES

# Identifying blockers sorts more faces than a visibility test does, and keeps an aggregation group per hidden face.
_EXPLAIN_COST_WEIGHT = 2
# Large views get sectors narrower than their average box, so that more boxes span a whole sector.
_LARGE_VIEW_RESOLUTION_FACTOR = "greatest(log10(count(*)) / 2 - 1, 1)"
# Small views widen their sectors less than in a visibility test, since the join cannot stop at the first blocker.
_EXPLAIN_RESOLUTION = f"{_LARGE_VIEW_RESOLUTION_FACTOR} * sqrt({SMALL_VIEW_RESOLUTION})"


def _rank_candidate_blockers(faces: DataFrame, sector_keys: Sequence[str]) -> DataFrame:
    """Return the faces that can be a nearest blocker in their sector, ranked by ``priority`` starting at 1.

    A face is pruned if it lies behind a top face that spans the sector and is at least as steep, since that
    top face is nearer and hides everything it would. Few candidates remain per sector, however deep the scene.
    """
    window = (["slot", *sector_keys], "dist_sq, steepness DESC, box_id, face_no")
    occluder_steepness = f"IF(fills_sector AND face_no = {TOP}, steepness, NULL)"
    ranked = faces.selectExpr(
        "*",
        f"row_number() {over_clause(*window)} AS priority",
        f"max({occluder_steepness}) {over_clause(*window, PRECEDING_ROWS_FRAME)} AS screen",
        f"max_by({MAX_DIST_SQ}, {occluder_steepness}) {over_clause(*window, PRECEDING_ROWS_FRAME)} AS screen_ends",
    )
    candidates = ranked.filter(
        "NOT coalesce(screen >= steepness AND screen_ends <= dist_sq, false)"
    )
    return prepare_blocker_faces(
        candidates, sector_keys, "box_id", "face_no", "priority"
    )


def _with_nearest_blocker(meeting: JoinInputs, *also: str) -> DataFrame:
    targets, blockers, keys = meeting
    ranked_blockers = _rank_candidate_blockers(blockers, keys)
    join_passes = [(targets, ranked_blockers)]
    if "cell" in keys:
        # In a crowded sector, the top-ranked blockers resolve nearly every face, so few faces are joined to the rest.
        top_ranked, remaining = (
            ranked_blockers.filter(f"priority {op} {SECTOR_BOXES.of(targets) // 6}")
            for op in ("<=", ">")
        )
        join_passes = [
            (targets, top_ranked),
            (
                join_blockers(
                    targets, top_ranked, keys, BLOCKER_HIDES_TARGET, "left_anti"
                ),
                remaining,
            ),
        ]
    return aggregate(
        union(
            join_blockers(*sides, keys, BLOCKER_HIDES_TARGET, "inner")
            for sides in join_passes
        ),
        ["slot", *keys, "box_id", "face_no"],
        "min_by(blocker_box_id, blocker_priority) AS blocker_box_id",
        "min_by(blocker_face_no, blocker_priority) AS blocker_face_no",
        "min(blocker_dist_sq) AS blocker_dist_sq",
        *also,
    )


def _build_fine_join_inputs(views: Views, target_filter: str) -> list[JoinInputs]:
    views.make_room(_EXPLAIN_COST_WEIGHT)
    return build_face_candidate_joins(
        Sectors.of(views, get_pairs_with_sectors(views, _EXPLAIN_RESOLUTION)),
        target_filter,
    )


def find_nearest_blockers(views: Views) -> DataFrame:
    """Return each hidden face with its nearest blocker, breaking ties by highest steepness, then by box and face."""
    blocked = union(map(_with_nearest_blocker, _build_fine_join_inputs(views, "true")))
    return views.thinned.restore(blocked.drop("slot", "sector", "cell"))


def _filter_hidden_by_one_box(meeting: JoinInputs) -> DataFrame:
    metric_aggs = (
        f"first({name}) AS {name}" for name in ("dx", "dy", "dist_sq", "steepness")
    )
    blocked = _with_nearest_blocker(meeting, *metric_aggs, f"first({area()}) AS area")
    candidates = blocked.filter("blocker_box_id <> box_id").selectExpr(
        "* EXCEPT (blocker_box_id, blocker_dist_sq)", "blocker_box_id AS sole_box_id"
    )
    blockers = prepare_blocker_faces(meeting.blockers, meeting.keys, "box_id")
    return join_blockers(
        candidates,
        blockers,
        meeting.keys,
        f"blocker_box_id <> sole_box_id AND {BLOCKER_HIDES_TARGET}",
        "left_anti",
    )


def find_sole_blockers(views: Views) -> DataFrame:
    """Return the faces hidden by exactly one other box, with their ``area`` and that box as ``sole_box_id``."""
    singly_blocked = union(
        map(_filter_hidden_by_one_box, _build_fine_join_inputs(views, IS_EXPOSED))
    )
    return views.thinned.restore(
        singly_blocked.selectExpr(
            *views.key, "box_id", "face_no", "area", "sole_box_id"
        )
    )


def _compute_hidden_masks(
    targets: DataFrame,
    blockers: DataFrame,
    keys: list[str],
    mask_no_expr: str,
    bit_expr: str,
) -> DataFrame:
    """Count the ``faces`` that boxes hide. Each face is one bit of a bitmask, which deduplicates repeated matches."""
    hidden_by_other_box = (
        f"{BLOCKER_HIDES_TARGET} AND (blocker_box_id <> box_id OR copies > 1)"
    )
    hidden = join_blockers(
        targets,
        prepare_blocker_faces(blockers, keys, "box_id"),
        keys,
        hidden_by_other_box,
        "inner",
    )
    masks = aggregate(
        hidden.selectExpr(
            "*",
            f"{mask_no_expr} AS mask_no",
            "copies - int(blocker_box_id = box_id) AS others",
        ),
        ["slot", "scene_id", *keys, "blocker_box_id", "mask_no", "others"],
        f"bit_or(shiftleft(1L, {bit_expr})) AS hidden",
    )
    return masks.selectExpr(
        "scene_id",
        *keys,
        "blocker_box_id AS box_id",
        "bit_count(hidden) * others AS faces",
    )


def _compute_hidden_masks_by_cell(
    targets: DataFrame, blockers: DataFrame, cell_keys: list[str]
) -> DataFrame:
    """Apply ``_compute_hidden_masks`` to crowded sectors, counting fully hidden cells without enumerating their faces."""
    box_keys = ["slot", *cell_keys, "box_id"]
    blockers = blockers.selectExpr(
        "*", f"bool_or({HIDES_CELL}) {over_clause(box_keys)} AS hides_cell"
    )
    fully_hidden = (
        blockers.filter("hides_cell")
        .select(*box_keys, "scene_id", "cell_faces")
        .distinct()
    )
    fully_hidden = fully_hidden.join(
        aggregate(targets, box_keys, "count(*) AS own_faces"), box_keys, "left"
    )
    partly_hidden = _compute_hidden_masks(
        targets,
        blockers.filter("NOT hides_cell"),
        cell_keys,
        "place DIV 64",
        "int(place % 64)",
    )
    return union(
        [
            partly_hidden,
            fully_hidden.selectExpr(
                "*", "cell_faces - coalesce(own_faces, 0) AS faces"
            ).filter("faces > 0"),
        ]
    )


def _count_hidden_faces(
    join_inputs: list[JoinInputs],
    view_keys: Sequence[str],
    box_filter: LookupTable | None = None,
) -> DataFrame:
    """Count the faces of other boxes that each box hides, and the views in which it does.

    If ``box_filter`` is given, only those boxes are considered as blockers.
    """
    if box_filter:
        join_inputs = [
            inputs._replace(blockers=box_filter.onto(inputs.blockers, ["box_id"]))
            for inputs in join_inputs
        ]
    ordinary, *crowded = join_inputs
    counts = union(
        [
            _compute_hidden_masks(*ordinary, "box_id", "face_no"),
            *(_compute_hidden_masks_by_cell(*inputs) for inputs in crowded),
        ]
    )
    per_view = aggregate(
        counts, ["scene_id", *view_keys, "box_id"], "sum(faces) AS faces"
    )
    return aggregate(
        per_view,
        ["scene_id", "box_id"],
        "sum(faces) AS hidden_faces",
        "count(*) AS viewer_count",
    )


def _count_top_k_candidates(
    sectors: Sectors, view_keys: Sequence[str], k: int
) -> DataFrame:
    """Apply ``_count_hidden_faces`` only to the boxes that could rank in their scene's top ``k``.

    A box's count is bounded above by the number of faces in its sectors or, in a crowded sector, in the cells
    it may hide. Exact counts for the boxes with the highest upper bounds give a lower bound on the k-th score,
    which prunes most boxes.
    """
    join_inputs = build_face_candidate_joins(sectors, "true", walls=None)
    face_counts = [
        sectors.ordinary.selectExpr(
            "scene_id", "box_id", f"sum(6 * copies) {over_clause(['slot'])} AS load"
        )
    ]
    for _, blockers, cell_keys in join_inputs[1:]:
        face_counts.append(
            blockers.selectExpr(
                "slot", *cell_keys, "scene_id", "box_id", "cell_faces AS load"
            ).distinct()
        )
    upper_bounds = checkpoint(
        aggregate(union(face_counts), ["scene_id", "box_id"], "sum(load) AS at_most")
    )
    seed_boxes = top_n_per_group(
        upper_bounds, ["scene_id"], "at_most DESC, box_id", 20 * k, "place"
    ).select("box_id")
    scores = _count_hidden_faces(join_inputs, view_keys, LookupTable(seed_boxes))
    kth_scores = top_n_per_group(
        scores, ["scene_id"], "hidden_faces DESC", k, "place"
    ).filter(f"place = {int(k)}")
    with_threshold = join_group_attributes(
        upper_bounds,
        kth_scores.selectExpr("scene_id", "hidden_faces"),
        ["scene_id"],
        "left",
    )
    candidates = with_threshold.filter("at_most >= coalesce(hidden_faces, 0)").select(
        "box_id"
    )
    return _count_hidden_faces(join_inputs, view_keys, LookupTable(candidates))


def find_top_occluders(views: Views, k: int) -> DataFrame:
    """Return the ``k`` boxes per scene that hide the most faces of other boxes, summed over the scene's views."""
    views.make_room(_EXPLAIN_COST_WEIGHT)
    pairs, totals = get_pairs_with_sectors(views), []
    if views.hot_scenes is not None:
        hot_scenes = broadcast(views.hot_scenes.select("scene_id"))
        hot_pairs, pairs = (
            pairs.join(hot_scenes, "scene_id", how) for how in ("semi", "anti")
        )
        totals.append(
            _count_top_k_candidates(
                Sectors.of(views, checkpoint(hot_pairs)), views.key, k
            )
        )
    small_scene_sectors = Sectors(
        explode_boxes_to_sectors(pairs), views.key, may_be_crowded=False
    )
    totals.append(
        _count_hidden_faces(
            build_face_candidate_joins(small_scene_sectors, "true"), views.key
        )
    )
    return top_n_per_group(
        views.thinned.restore(union(totals)),
        ["scene_id"],
        "hidden_faces DESC, box_id",
        k,
        "box_rank",
    )


def _with_layer_mask(
    pairs: DataFrame, visible_faces: DataFrame, view_keys: Sequence[str]
) -> DataFrame:
    """Add ``layer``, the bitmask of each box's newly visible faces.

    A view's boxes are shuffled together in buckets, since rows with the same eye compress far better when adjacent.
    """
    masks = aggregate(
        visible_faces,
        ["slot", *view_keys, "view_size", "box_id"],
        f"{face_mask_agg()} AS mask",
    ).drop("slot")
    bucket_expr = (
        f"pmod(xxhash64(box_id), view_size DIV {SMALL_VIEW_THRESHOLD} + 1) AS bundle"
    )
    bucketed = union([pairs, masks]).selectExpr("*", bucket_expr)
    layer_expr = f"coalesce(bit_or(mask) {over_clause([*view_keys, 'bundle', 'box_id'])}, 0) AS layer"
    return (
        repartition_by_keys(bucketed, *view_keys, "bundle")
        .selectExpr("*", layer_expr)
        .filter("mask IS NULL")
    )


def peel_layers(views: Views, num_layers: int) -> DataFrame:
    """Return each measured face with ``layer_no``, the depth-peeling pass that reveals it, or null if none does."""
    pair_key = [*views.key, "box_id"]
    initial_pairs = get_pairs_with_sectors(views, SMALL_VIEW_RESOLUTION)
    pairs = materialize_to_table(
        initial_pairs.selectExpr(
            "*", "0 AS peeled", "CAST(array() AS ARRAY<INT>) AS layers"
        )
    )
    for _ in range(num_layers):
        sectors = Sectors.of(
            views, pairs.drop("layers").filter("bit_count(peeled) < 6")
        )
        visible_faces = find_unoccluded_in_sectors(
            sectors,
            f"NOT {in_mask('peeled')} AND (bit_get(peeled, {TOP}) = 1 OR {IS_EXPOSED})",
        )
        with_layer = _with_layer_mask(pairs, visible_faces, views.key)
        pairs = materialize_to_table(
            with_layer.selectExpr(
                *initial_pairs.columns,
                "peeled | layer AS peeled",
                "array_append(layers, layer) AS layers",
            )
        )
    layer_cases = " ".join(
        f"WHEN {in_mask(f'layers[{i}]')} THEN {i + 1}" for i in range(num_layers)
    )
    faces = explode_faces(pairs).filter(has_face_and_eye_coordinates())
    return views.thinned.restore(
        faces.selectExpr(*pair_key, "face_no", f"CASE {layer_cases} END AS layer_no")
    )


def _pointer_jump(
    links: DataFrame, next_links: LookupTable, view_keys: Sequence[str]
) -> DataFrame:
    """Extend each link with the link that starts at its endpoint, if one exists."""
    joined = next_links.onto(
        links, [*view_keys, "front_box_id", "front_face_no"], "left"
    )
    return joined.selectExpr(
        *view_keys,
        "box_id",
        "face_no",
        "coalesce(next_box_id, front_box_id) AS front_box_id",
        "coalesce(next_face_no, front_face_no) AS front_face_no",
        "hops + coalesce(next_hops, 0) AS hops",
    )


def _index_links_by_start(
    links: DataFrame, row_count: int, view_keys: Sequence[str]
) -> LookupTable:
    next_links = links.selectExpr(
        *view_keys, "box_id", "face_no", "front_box_id", "front_face_no", "hops"
    )
    return LookupTable(
        next_links.toDF(
            *view_keys,
            "front_box_id",
            "front_face_no",
            "next_box_id",
            "next_face_no",
            "next_hops",
        ),
        row_count,
    )


def resolve_blocker_chains(blocked: DataFrame, view_keys: Sequence[str]) -> DataFrame:
    """Resolve each row of ``find_nearest_blockers`` to the visible face at the end of its blocker chain.

    Pointer jumping doubles the length of every link in each pass, so the number of passes is
    logarithmic in the longest chain. Only faces that are themselves blockers take part in the
    iteration; all other faces are joined once at the end.
    """
    links = checkpoint(
        blocked.selectExpr(
            *view_keys,
            "box_id",
            "face_no",
            "blocker_box_id AS front_box_id",
            "blocker_face_no AS front_face_no",
            "1 AS hops",
        )
    )
    blockers = links.selectExpr(
        *view_keys, "front_box_id AS box_id", "front_face_no AS face_no"
    ).distinct()
    inner_links, row_count = checkpoint_with_aggregates(
        links.join(blockers, [*view_keys, "box_id", "face_no"], "left_semi"), "count(*)"
    )
    max_hops = hop_limit = 1
    while row_count and max_hops == hop_limit:
        inner_links = materialize_to_table(
            _pointer_jump(
                inner_links,
                _index_links_by_start(inner_links, row_count, view_keys),
                view_keys,
            )
        )
        max_hops = inner_links.selectExpr("max(hops)").first()[0]
        hop_limit = 2 * hop_limit
    return _pointer_jump(
        links, _index_links_by_start(inner_links, row_count, view_keys), view_keys
    )
