"""Routing over networks of viewers connected by unobstructed sight lines.

A scene with thousands of viewers has millions of candidate lines, but its routes need only one line per viewer. In
such scenes lines are evaluated lazily: viewers offer their routes best first, in batches that grow with each pass,
and a line is traced only if the offer would improve the receiver's route.
"""

from pyspark.sql import DataFrame

from sightline.functions.faces import AXES
from sightline.operators.box_index import BoxIndex
from sightline.operators.frames import aggregate, union
from sightline.operators.graphs import shortest_paths_to_root
from sightline.operators.numbering import with_row_number
from sightline.operators.rays import clear_lines, lines_between
from sightline.operators.skew import LookupTable, join_group_attributes, skew_aware_join
from sightline.scratch import checkpoint_with_aggregates, materialize_to_table
from sightline.settings import MANY_VIEWERS

_OFFER_GROWTH_PER_PASS = 8
_VIEWER_COLUMNS = ["scene_id", "viewer_id", *AXES]


def _get_improving_offers(routes: DataFrame) -> DataFrame:
    """Return an ``offer`` for each route not yet offered, if it improves on the worst route in its scene."""
    worst_routes = aggregate(routes, ["scene_id"], "max(route) AS worst")
    offer_expr = "named_struct('root', route.root, 'hops', route.hops + 1, 'via', viewer_id) AS offer"
    offers = join_group_attributes(
        routes.filter("is_new").selectExpr(*_VIEWER_COLUMNS, offer_expr),
        worst_routes,
        ["scene_id"],
    )
    return materialize_to_table(offers.filter("offer < worst").drop("worst"))


def _get_unsettled_viewers(routes: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the viewers whose route is worse than their scene's best offer, which no later offer can improve on."""
    best_offers = aggregate(offers, ["scene_id"], "min(offer) AS best")
    return join_group_attributes(routes, best_offers, ["scene_id"]).filter(
        "best < route"
    )


def _apply_offers(
    routes: DataFrame, offers: DataFrame, box_index: BoxIndex
) -> DataFrame:
    senders = offers.selectExpr(
        "scene_id", "offer", *(f"{axis} AS from_{axis}" for axis in AXES)
    )
    candidates = skew_aware_join(
        senders, _get_unsettled_viewers(routes, offers), ["scene_id"]
    ).filter("offer < route")
    # Always start a line at the smaller id so that rounding is identical in both directions.
    lines = candidates.selectExpr(
        "scene_id",
        "struct(viewer_id, offer) AS pair",
        *(f"IF(offer.via < viewer_id, from_{axis}, {axis}) AS {axis}" for axis in AXES),
        *(
            f"IF(offer.via < viewer_id, {axis} - from_{axis}, from_{axis} - {axis}) AS d{axis}"
            for axis in AXES
        ),
    )
    best_received = aggregate(
        clear_lines(lines, box_index).select("pair.*"),
        ["viewer_id"],
        "min(offer) AS offer",
    )
    sender_flags = offers.selectExpr("viewer_id", "true AS has_offered")
    is_shorter = (
        "offer IS NOT NULL AND (offer.root, offer.hops) < (route.root, route.hops)"
    )
    joined = routes.join(best_received, "viewer_id", "left").join(
        sender_flags, "viewer_id", "left"
    )
    is_new_expr = f"is_new AND has_offered IS NULL OR {is_shorter} AS is_new"
    return materialize_to_table(
        joined.selectExpr(*_VIEWER_COLUMNS, "least(route, offer) AS route", is_new_expr)
    )


def _explore_routes(
    viewers: DataFrame, box_index: BoxIndex, max_scene_viewers: int
) -> tuple[DataFrame, DataFrame]:
    """Return the route edges ``a, b`` found in a bounded number of passes, and the viewers whose other edges may still matter."""
    initial_route = (
        "named_struct('root', viewer_id, 'hops', 0, 'via', bigint(NULL)) AS route"
    )
    routes = materialize_to_table(
        viewers.selectExpr(*_VIEWER_COLUMNS, initial_route, "true AS is_new")
    )
    offers, batch_size = _get_improving_offers(routes), 1
    while (
        batch_size < _OFFER_GROWTH_PER_PASS * max_scene_viewers and not offers.isEmpty()
    ):
        ranked = with_row_number(
            offers, ["scene_id"], ["offer"], "place", max_scene_viewers
        )
        routes = _apply_offers(
            routes,
            materialize_to_table(ranked.filter(f"place <= {batch_size}")),
            box_index,
        )
        offers, batch_size = (
            _get_improving_offers(routes),
            batch_size * _OFFER_GROWTH_PER_PASS,
        )
    edges = routes.filter("route.hops > 0").selectExpr(
        "viewer_id AS a", "route.via AS b"
    )
    return (
        edges,
        union(
            df.select(*_VIEWER_COLUMNS)
            for df in (offers, _get_unsettled_viewers(routes, offers))
        ).distinct(),
    )


def compute_relay_routes(viewers: DataFrame, box_index: BoxIndex) -> DataFrame:
    """Return each located viewer (``node``) with its smallest reachable id (``root``), ``hops`` and next hop (``via``).

    All-pairs tracing is limited to scenes with few viewers, and to the viewers that ``_explore_routes`` leaves unresolved.
    """
    scene_sizes = aggregate(viewers, ["scene_id"], "count(*) AS peers").filter(
        f"peers > {MANY_VIEWERS.of(viewers)}"
    )
    large_scenes, large_scene_count, max_scene_viewers = checkpoint_with_aggregates(
        scene_sizes, "count(*)", "max(peers)"
    )
    all_pairs_viewers, edge_dfs = viewers, []
    if large_scene_count:
        with_scene_size = LookupTable(large_scenes, large_scene_count).onto(
            viewers, ["scene_id"], "left"
        )
        route_edges, unresolved = _explore_routes(
            with_scene_size.filter("peers IS NOT NULL"), box_index, max_scene_viewers
        )
        all_pairs_viewers = materialize_to_table(
            with_scene_size.filter("peers IS NULL")
            .select(*_VIEWER_COLUMNS)
            .union(unresolved)
        )
        edge_dfs = [route_edges]
    edge_dfs.append(
        clear_lines(lines_between(all_pairs_viewers), box_index)
        .select("pair.*")
        .toDF("a", "b")
    )
    return shortest_paths_to_root(
        viewers.selectExpr("viewer_id AS node"), union(edge_dfs)
    )
