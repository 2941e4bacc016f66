"""Tests for the ML models: held-out accuracy, data leakage and edge-case input."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from sightline.learning import viewpoints
from sightline.operators.faces import filter_located_eyes
from sightline.plans import predictions
from sightline.plans.common_sql import build_query
from sightline.sources.store import Output
from sightline.sources.tables import SCHEMAS, read_points, table_path
from tests.comparing import assert_same_rows, run_sql
from tests.tables import START_TIME, write_tables

AXES = ["x", "y", "z"]
VIEW = ["view_x", "view_y", "view_z"]


def join_with_ground_truth(result_df, sql: str, data_dir: str) -> pd.DataFrame:
    actual = result_df.toPandas()
    expected = run_sql(build_query(sql), data_dir).to_pandas()
    merged = actual.merge(expected, validate="1:1")
    assert len(merged) == len(actual) == len(expected)
    return merged


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    labels = labels.astype(bool)
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def create_modified_copy(
    data_dir: str, target_dir, modified_table: str, sql: str
) -> str:
    for name in SCHEMAS:
        table: pa.Table = run_sql(
            sql if name == modified_table else f"FROM {name}", data_dir
        )
        pq.write_table(table, table_path(str(target_dir), name))
    return str(target_dir)


def test_seen_faces_model_meets_auc_threshold_and_is_saved(spark, medium_dir, out_dir):
    scored = predictions.learn_seen_faces(spark, medium_dir, out_dir)
    sql = """SELECT check_id, seen, CASE WHEN seen IS NULL THEN 'unlabelled'
        WHEN checked_at < '2025-03-22' THEN 'train' ELSE 'test' END AS data_role FROM usable_checks"""
    held_out = join_with_ground_truth(scored, sql, medium_dir).query(
        "data_role == 'test'"
    )
    assert (auc := area_under_roc(held_out.seen_probability, held_out.seen)) >= 0.85
    output = Output(spark, out_dir)
    assert output.table("quality").latest().first()[:2] == pytest.approx(
        (len(held_out), auc), abs=1e-3
    )
    assert len(PipelineModel.load(output.table("model").latest_folder()).stages) == 2


def test_held_out_labels_do_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    flip_labels_sql = "SELECT * REPLACE (seen <> (checked_at >= '2025-03-22') AS seen) FROM sight_checks"
    flipped_dir = create_modified_copy(
        awkward_dir, tmp_path, "sight_checks", flip_labels_sql
    )
    baseline, modified = (
        predictions.learn_seen_faces(spark, data_dir).toArrow()
        for data_dir in (awkward_dir, flipped_dir)
    )
    assert_same_rows(baseline, modified)
    assert baseline.to_pandas().seen_probability.between(0, 1).all()


def test_surrogate_generalizes_to_unseen_scenes(spark, medium_dir):
    sql = """SELECT viewer_id, box_id, face, los_hidden,
        CASE WHEN scene_id % 5 = 0 THEN 'test' ELSE 'train' END AS data_role
        FROM viewer_verdicts WHERE d2 IS NOT NULL"""
    rows = join_with_ground_truth(
        predictions.learn_occlusion_surrogate(spark, medium_dir), sql, medium_dir
    )
    held_out = rows.query("data_role == 'test'")
    assert rows.hidden_probability.between(0, 1).all()
    assert area_under_roc(held_out.hidden_probability, held_out.los_hidden) >= 0.85


def test_height_model_outperforms_median_baseline(spark, medium_dir):
    sql = """SELECT box_id, z_min, z_max FROM tidy_boxes
        WHERE x_min + x_max + y_min + y_max + z_min IS NOT NULL AND coalesce(z_max >= z_min, true)"""
    rows = join_with_ground_truth(
        predictions.learn_missing_heights(spark, medium_dir), sql, medium_dir
    )
    train, test = (rows[rows.data_role == role] for role in ("train", "test"))
    baseline = test.z_min + (train.z_max - train.z_min).median()
    assert (rows.predicted_z_max >= rows.z_min).all()
    assert (test.predicted_z_max - test.z_max).abs().mean() <= 0.55 * (
        baseline - test.z_max
    ).abs().mean()


def test_held_out_heights_do_not_leak_and_missing_heights_are_imputed(
    strained_spark, awkward_dir, tmp_path, out_dir
):
    raise_heights_sql = """SELECT * REPLACE (CASE WHEN id % 10 = 0 AND z_max >= z_min THEN z_max + 50 ELSE z_max END AS z_max)
        FROM boxes"""
    baseline = predictions.learn_missing_heights(strained_spark, awkward_dir, out_dir)
    modified = predictions.learn_missing_heights(
        strained_spark,
        create_modified_copy(awkward_dir, tmp_path, "boxes", raise_heights_sql),
    )
    assert_same_rows(baseline.toArrow(), modified.toArrow())
    saved_boxes = Output(strained_spark, out_dir).table("boxes").latest().collect()
    imputed = {
        row.box_id: row.predicted_z_max
        for row in baseline.where("data_role = 'missing'").collect()
    }
    assert (
        imputed
        and {row.id: row.z_max for row in saved_boxes if row.z_max_predicted} == imputed
    )
    assert len(saved_boxes) == run_sql("FROM boxes", awkward_dir).num_rows


def check_convergence_and_get_cost(rows: pd.DataFrame) -> float:
    """Assert that each scene converged to the expected number of clusters, and return the sum of squared distances."""
    total_cost = 0.0
    for _, scene in rows.groupby("scene_id"):
        points = scene[AXES].to_numpy()
        centroids = scene.groupby("viewpoint_no")[VIEW].first()
        assert list(centroids.index) == list(
            range(1, 1 + min(4, len(np.unique(points, axis=0))))
        )
        costs = ((points - scene[VIEW].to_numpy()) ** 2).sum(axis=1)
        assert costs == pytest.approx(
            ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2).min(axis=1)
        )
        cost_at_means = (
            (points - scene.groupby("viewpoint_no")[AXES].transform("mean").to_numpy())
            ** 2
        ).sum()
        assert costs.sum() - cost_at_means <= 0.01 * costs.sum() + 1e-6
        total_cost += costs.sum()
    return total_cost


@pytest.mark.parametrize(
    ("session", "folder"), [("spark", "medium_dir"), ("strained_spark", "awkward_dir")]
)
def test_viewpoints_converge_and_are_saved_as_viewers(
    request, out_dir, session, folder
):
    spark = request.getfixturevalue(session)
    data_dir = request.getfixturevalue(folder)
    rows = join_with_ground_truth(
        predictions.cluster_viewpoints(spark, data_dir, out_dir),
        "FROM located_points",
        data_dir,
    )
    single_cluster_cost = (
        ((rows[AXES] - rows.groupby("scene_id")[AXES].transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert check_convergence_and_get_cost(rows) <= 0.3 * single_cluster_cost
    viewers = Output(spark, out_dir).table("viewers").latest().toPandas()
    assert sorted(viewers.id) == list(
        range(1, 1 + len(rows.groupby(["scene_id", "viewpoint_no"])))
    )


def test_centroid_initialization_finds_rare_distant_outliers(spark, tmp_path):
    positions = (
        np.random.default_rng(0).normal(size=(4000, 3))
        + 10_000 * np.eye(4, 3)[np.arange(4000).clip(max=3)]
    )
    data_dir = write_tables(
        tmp_path,
        track_points=[
            (i, 1, 1, *position, START_TIME, START_TIME)
            for i, position in enumerate(positions)
        ],
    )
    points = filter_located_eyes(read_points(spark, data_dir))
    centroids = viewpoints.typical_viewpoints(points, 4)
    assert (
        check_convergence_and_get_cost(
            viewpoints.with_nearest_viewpoint(points, centroids).toPandas()
        )
        <= 1.1 * positions.size
    )
