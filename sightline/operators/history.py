"""Compute the periods during which each face was visible as boxes were edited.

Visibility is not recomputed per edit. Box versions are joined once, and a face is visible for its version's
validity interval minus the intervals of the versions that occlude it. In heavily edited sectors, a time bucket is
part of the join key, so versions that are far apart in time are never compared. Times are in microseconds.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sightline.operators.crowds import JoinInputs, Sectors
from sightline.operators.edits import ALWAYS, NEVER
from sightline.operators.frames import (
    CUMULATIVE_ROWS_FRAME,
    aggregate,
    over_clause,
    repartition_by_keys,
    union,
)
from sightline.operators.line_of_sight import (
    IS_EXPOSED,
    BLOCKER_HIDES_TARGET,
    prepare_blocker_faces,
    build_face_candidate_joins,
)
from sightline.operators.numbering import with_row_number
from sightline.operators.sectors import (
    SMALL_VIEW_RESOLUTION,
    explode_boxes_to_sectors,
    get_pairs_with_sectors,
)
from sightline.operators.skew import (
    LookupTable,
    join_group_attributes,
    find_skewed_groups,
)
from sightline.operators.slots import join_blockers
from sightline.operators.views import Views
from sightline.scratch import materialize_to_table
from sightline.settings import EPOCH_VERSIONS

_FACE_KEYS = ["viewer_id", "box_id", "face_no"]
_IS_ALWAYS_VALID = f"(since = {ALWAYS} AND until = {NEVER})"
# Relative cost: blockers are sorted for two joins rather than one, and every visible face carries its time intervals.
_HISTORY_WEIGHT = 2


def _split_into_epochs(versions: DataFrame, sector_keys: Sequence[str]) -> DataFrame:
    """Bucket each sector's start and end events into epochs, and split versions at the epoch boundaries.

    An epoch holds twice as many events as the sector's peak number of concurrent boxes. Splitting therefore at most
    doubles the row count, regardless of how long some versions last or how often other boxes change.
    """
    events = versions.selectExpr(
        "*", "posexplode(array(until, since)) AS (is_start, time)"
    )
    ordered_events = materialize_to_table(
        with_row_number(events, sector_keys, ["time", "is_start", "box_id"], "event_no")
    )
    start_events = with_row_number(
        ordered_events.filter("is_start = 1"), sector_keys, ["event_no"], "start_no"
    )
    max_concurrent_expr = f"greatest(max(2 * start_no - event_no), {EPOCH_VERSIONS.of(versions)} DIV 4) AS at_once"
    events_with_epoch = join_group_attributes(
        ordered_events,
        aggregate(start_events, sector_keys, max_concurrent_expr),
        sector_keys,
    ).selectExpr("*", "event_no DIV (2 * at_once) AS epoch")
    epoch_starts = aggregate(
        events_with_epoch, [*sector_keys, "epoch"], "min(time) AS opens"
    )
    epoch_bounds = epoch_starts.selectExpr(
        "*", f"lead(opens, 1, {NEVER}) {over_clause(sector_keys, 'epoch')} AS closes"
    )
    version_epochs = aggregate(
        events_with_epoch,
        versions.columns,
        "sequence(min(epoch), max(epoch)) AS epochs",
    )
    split_versions = join_group_attributes(
        version_epochs.selectExpr("*", "explode(epochs) AS epoch"),
        epoch_bounds,
        [*sector_keys, "epoch"],
    ).selectExpr(
        "* EXCEPT (since, until, epochs, opens, closes)",
        "greatest(since, opens) AS since",
        "least(until, closes) AS until",
    )
    return materialize_to_table(split_versions.filter("since < until"))


def assign_epochs(sector_versions: DataFrame, view_keys: Sequence[str]) -> DataFrame:
    """Add an ``epoch`` to versions exploded by sector. Versions that overlap in time in a sector share an epoch."""
    sector_keys = [*view_keys, "sector"]
    version_counts = aggregate(
        sector_versions,
        sector_keys,
        f"count_if(until < {NEVER}) AS ended",
        f"count_if(until = {NEVER}) AS lasting",
    )
    # Open-ended versions all overlap anyway. Where they are the majority, epochs would only replicate them.
    high_churn_sectors = LookupTable(
        version_counts.filter(
            f"ended > greatest(lasting, {EPOCH_VERSIONS.of(sector_versions)})"
        ).drop("lasting")
    )
    if not high_churn_sectors.rows:
        return sector_versions.selectExpr("*", "0L AS epoch")
    flagged = high_churn_sectors.onto(sector_versions, sector_keys, "left")
    low_churn_versions = flagged.filter("ended IS NULL").selectExpr(
        *sector_versions.columns, "0L AS epoch"
    )
    return low_churn_versions.unionByName(
        _split_into_epochs(
            materialize_to_table(flagged.filter("ended IS NOT NULL").drop("ended")),
            sector_keys,
        )
    )


def _spans_to_deltas(spans: DataFrame) -> DataFrame:
    return spans.selectExpr(
        *_FACE_KEYS, "stack(2, start, rise, stop, -rise) AS (time, step)"
    )


def _visibility_delta_spans(meeting: JoinInputs) -> DataFrame:
    """Return intervals with a visibility delta ``rise``: +1 while a face exists, -1 for each face occluding it."""
    targets, keys = meeting.targets, meeting.keys
    blockers = prepare_blocker_faces(meeting.blockers, keys, "since", "until")
    # An always-valid box occludes a face for its whole interval or not at all, so only the anti join needs it.
    transient_blockers = prepare_blocker_faces(
        meeting.blockers.filter(f"NOT {_IS_ALWAYS_VALID}"), keys, "since", "until"
    )
    occludes_full_interval = (
        f"blocker_since <= since AND until <= blocker_until AND {BLOCKER_HIDES_TARGET}"
    )
    occludes_during_overlap = (
        f"blocker_since < until AND since < blocker_until AND {BLOCKER_HIDES_TARGET}"
    )
    candidate_targets = join_blockers(
        targets, blockers, keys, occludes_full_interval, "left_anti"
    )
    targets_with_id = candidate_targets.selectExpr(
        "*", "monotonically_increasing_id() AS target"
    )
    overlap_bounds = "greatest(since, blocker_since), least(until, blocker_until)"
    spans = join_blockers(
        targets_with_id, transient_blockers, keys, occludes_during_overlap, "left"
    ).selectExpr(
        "*",
        f"stack(2, true, since, until, false, {overlap_bounds}) AS (is_own, start, stop)",
    )
    # The join repeats a target's own span for each blocker. Grouping within the slot deduplicates without a shuffle.
    return aggregate(
        spans.filter("is_own OR blocker_since IS NOT NULL"),
        ["slot", "target", *_FACE_KEYS, "is_own", "start", "stop"],
        "IF(is_own, 1, -count(*)) AS rise",
    ).select(*_FACE_KEYS, "start", "stop", "rise")


def _sector_resolution(viewers: DataFrame) -> str:
    """Widen sectors for small views, though less than for a plain visibility check, which stops at the first blocker.

    Different eye positions with the same ``viewer_id`` share sectors. The sector width would affect their
    periods, so the resolution is left unchanged if any id is duplicated.
    """
    duplicate_ids = (
        viewers.distinct()
        .na.fill(0, ["viewer_id"])
        .groupBy("viewer_id")
        .count()
        .filter("count > 1")
    )
    return f"sqrt({SMALL_VIEW_RESOLUTION})" if duplicate_ids.isEmpty() else "1"


def compute_visible_periods(versions: DataFrame, viewers: DataFrame) -> DataFrame:
    """Return the maximal intervals, ``since`` to ``until``, in which each viewer sees each face by line of sight."""
    views = Views(versions, viewers, thin=False)
    views.make_room(_HISTORY_WEIGHT)
    # Materialize the pairs: the scans for high-churn and skewed sectors would otherwise each reshuffle all versions.
    pairs = materialize_to_table(
        get_pairs_with_sectors(views, _sector_resolution(viewers)).drop("scene_id")
    )
    sector_versions = explode_boxes_to_sectors(pairs).drop("deepest", "fills_sector")
    sectors = Sectors.of_copies(
        views, assign_epochs(sector_versions, views.key), "epoch"
    )
    spans = union(
        map(
            _visibility_delta_spans,
            build_face_candidate_joins(sectors, IS_EXPOSED, walls=_IS_ALWAYS_VALID),
        )
    )
    if (
        find_skewed_groups(
            versions.filter(f"until < {NEVER}").groupBy("box_id").count(), "count"
        )
        is None
    ):
        # Share one shuffle between the aggregation and the windows, unless a skewed box needs its deltas summed first.
        spans = repartition_by_keys(spans, "viewer_id", "box_id")
    net_deltas = aggregate(
        _spans_to_deltas(spans), [*_FACE_KEYS, "time"], "sum(step) AS step"
    ).filter("step <> 0")
    running_totals = net_deltas.selectExpr(
        *_FACE_KEYS,
        "time AS since",
        f"lead(time) {over_clause(_FACE_KEYS, 'time')} AS until",
        f"sum(step) {over_clause(_FACE_KEYS, 'time', CUMULATIVE_ROWS_FRAME)} AS level",
    )
    return running_totals.filter("level = 1").selectExpr(
        *_FACE_KEYS,
        f"row_number() {over_clause(_FACE_KEYS, 'since')} AS period_no",
        "since",
        "until",
    )
