"""Process queued report requests, each with a scene, rule set and position given as raw user input."""

from pyspark.sql import DataFrame, SparkSession

from sightline.functions.faces import AXES
from sightline.functions.numbers import (
    first_matching_label,
    is_invalid_number,
    literal,
    parse_decimal,
)
from sightline.operators.frames import aggregate, union
from sightline.operators.views import Views, filter_boxes_by_scenes
from sightline.operators.visibility import (
    OcclusionRules,
    flatten_report,
    judge,
    order_report,
)
from sightline.plans.common import DEFAULT_POSITION
from sightline.scratch import checkpoint
from sightline.sources.archive import ReportArchive
from sightline.sources.store import Output
from sightline.sources.tables import read_boxes, read_table


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and return each with its ``rules`` and eye position, or a rejection ``reason``."""
    known_rules = ", ".join(f"'{rules.value}'" for rules in OcclusionRules)
    rejection_reason = first_matching_label(
        {"unknown_rule_set": f"rule_set NOT IN ({known_rules})"}
        | {f"bad_viewer_{axis}": is_invalid_number(f"typed_{axis}") for axis in AXES}
    )
    column_exprs = {"rules": f"coalesce(rule_set, '{OcclusionRules.BOTH.value}')"}
    column_exprs |= {
        axis: f"coalesce(typed_{axis}, {literal(default)})"
        for axis, default in zip(AXES, DEFAULT_POSITION)
    }
    parsed = requests.distinct().selectExpr(
        "*", *(f"{parse_decimal(f'viewer_{axis}')} AS typed_{axis}" for axis in AXES)
    )
    return parsed.selectExpr(
        "run_id",
        "scene_id",
        f"{rejection_reason} AS reason",
        *(
            f"IF(reason IS NULL, {expr}, NULL) AS {name}"
            for name, expr in column_exprs.items()
        ),
    )


def _run_batch(runs: DataFrame, boxes: DataFrame, out: Output, part: int) -> None:
    def build_views(rules: OcclusionRules) -> Views:
        eyes = runs.filter(f"rules = '{rules.value}'").selectExpr(
            "run_id", "scene_id", *AXES
        )
        return Views(boxes, eyes, ["run_id"], tallied=True)

    views_per_rule_set = [build_views(rules) for rules in OcclusionRules]
    visibility_df = checkpoint(union(map(judge, views_per_rule_set, OcclusionRules)))
    ReportArchive(out, "run_id").add(
        order_report(
            visibility_df,
            sum(views.pair_count for views in views_per_rule_set),
            "run_id",
        ),
        part,
    )
    face_counts = aggregate(
        flatten_report(visibility_df, "run_id"),
        ["run_id"],
        "count(*) AS judged",
        "count_if(visible) AS seen",
    )
    outcomes = runs.join(face_counts, "run_id", "left").selectExpr(
        "run_id",
        "scene_id",
        "IF(reason IS NULL, 'done', 'rejected') AS status",
        "rules AS rule_set",
        *(f"{axis} AS viewer_{axis}" for axis in AXES),
        "IF(reason IS NULL, coalesce(judged, 0), NULL) AS faces",
        "IF(reason IS NULL, coalesce(seen, 0), NULL) AS visible_faces",
        "reason",
    )
    out.table("finished_runs").append(outcomes, part)


def run_view_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Generate a report for each pending request and return the outcomes of all runs.

    New requests are first recorded in ``taken_runs``. Their CSV ``reports`` and ``finished_runs`` rows
    are then written under the same part number, so a restart resumes exactly the interrupted batch,
    even if the queue has grown since. Use ``ReportArchive`` to look up a run's report.
    """
    out = Output(spark, out_dir)
    claimed_table = out.table("taken_runs")
    finished_table = out.table("finished_runs")
    pending = validate_requests(read_table(spark, data_dir, "view_runs"))
    if claimed_table.parts():
        pending = pending.join(claimed_table.all(), "run_id", "left_anti")
    if not claimed_table.parts() or not pending.isEmpty():
        claimed_table.append(pending)
    for part in sorted(claimed_table.parts().keys() - finished_table.parts().keys()):
        runs = claimed_table.read([part])
        _run_batch(
            runs, filter_boxes_by_scenes(read_boxes(spark, data_dir), runs), out, part
        )
    return finished_table.all().drop("reason")
