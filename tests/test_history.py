"""Tests that long edit logs produce correct visibility periods, with candidate pairs linear in the edit count."""

import random

from sightline.operators import edits, history
from sightline.operators.sectors import explode_boxes_to_sectors, get_pairs_with_sectors
from sightline.operators.views import Views
from sightline.plans import occlusion, occlusion_sql
from sightline.settings import EPOCH_VERSIONS
from sightline.sources.tables import read_boxes, read_table, read_viewers
from tests.comparing import assert_same_rows, run_sql
from tests.tables import START_TIME, UNIT_BOX, at, write_tables
from tests.test_belts import count_candidate_pairs, create_session


def test_epoch_partitioning_preserves_periods(spark, tmp_path):
    rng = random.Random(0)

    def make_random_box() -> tuple:
        x, y = rng.randint(2, 9), rng.randint(-2, 2)
        return x, y, 0, x + rng.randint(1, 2), y + rng.randint(1, 3), rng.randint(1, 4)

    operations = ["update"] * 5 + ["delete"]
    data_dir = write_tables(
        tmp_path,
        boxes=[(box_id, 1, *make_random_box()) for box_id in range(8)],
        viewers=[(1, 1, 0, 0, 2), (2, 1, 5.5, 0.5, 9)],
        box_edits=[
            (
                edit_id,
                rng.randint(4, 12),
                1,
                rng.choice(operations),
                *make_random_box(),
                at(rng.randrange(60)),
                START_TIME,
            )
            for edit_id in range(200)
        ],
    )
    periods = occlusion.visibility_history(
        create_session(spark, {EPOCH_VERSIONS.key: 5}), data_dir
    ).toArrow()
    assert_same_rows(periods, run_sql(occlusion_sql.VISIBILITY_HISTORY, data_dir))


def test_candidate_pairs_scale_linearly_with_edits_to_one_box(spark, tmp_path):
    pair_counts = []
    for num_edits in (4000, 8000):
        data_dir = write_tables(
            tmp_path / str(num_edits),
            boxes=[(1, 1, *UNIT_BOX), (2, 1, -3, -3, 0, -2, -2, 1)],
            viewers=[(1, 1, 3, 3, 5)],
            box_edits=[
                (i, 1, 1, "update", 0, 0, 0, 1, 1, 1 + i / num_edits, at(i), START_TIME)
                for i in range(num_edits)
            ],
        )
        versions = edits.build_version_history(
            read_boxes(spark, data_dir), read_table(spark, data_dir, "box_edits")
        )
        views = Views(versions, read_viewers(spark, data_dir), thin=False)
        epoch_rows = history.assign_epochs(
            explode_boxes_to_sectors(get_pairs_with_sectors(views)), views.key
        )
        pair_counts.append(
            count_candidate_pairs(
                epoch_rows, epoch_rows, ["viewer_id", "sector", "epoch"]
            )
        )
    assert pair_counts[1] < 2.1 * pair_counts[0] and pair_counts[1] < 8000**2 / 100


def test_large_sector_with_relatively_few_edits_stays_in_one_epoch(spark):
    versions = spark.range(1200).selectExpr(
        "1L AS viewer_id",
        "0L AS sector",
        "id % 1000 AS box_id",
        f"IF(id < 1000, {edits.ALWAYS}, box_id) AS since",
        f"IF(id < 200, box_id, {edits.NEVER}) AS until",
    )
    epoch_rows = history.assign_epochs(versions, ["viewer_id"])
    assert_same_rows(
        epoch_rows.toArrow(), versions.selectExpr("*", "0L AS epoch").toArrow()
    )
