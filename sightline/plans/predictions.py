"""Jobs that train a model on a subset of the data and apply it to the full dataset."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from sightline.functions.faces import AXES, BOX_COORDINATES, in_mask
from sightline.functions.numbers import filled
from sightline.learning import classifier, features, heights, viewpoints
from sightline.operators.box_index import BoxIndex
from sightline.operators.checks import usable_checks
from sightline.operators.faces import filter_located_eyes, solid_boxes
from sightline.operators.frames import union
from sightline.operators.numbering import assign_ids
from sightline.operators.visibility import OcclusionRules, judge
from sightline.plans.common import FACE_NAME_COLUMN, load_stored_views
from sightline.scratch import checkpoint
from sightline.sources.store import Output
from sightline.sources.tables import read_boxes, read_checks, read_points

TRAINING_ENDS = datetime(2025, 3, 22, tzinfo=timezone.utc)


def _fit_and_score(
    dataset: DataFrame, feature_names: Sequence[str], probability_col: str, out: Output
) -> DataFrame:
    """Fit on the 'train' split, write the ``model`` and its 'test' metrics (``quality``), and score all rows."""
    model = classifier.fit(dataset.filter("data_role = 'train'"), feature_names)
    out.table("model").publish(model.save)
    scored = classifier.score(model, dataset, probability_col)
    out.table("quality").replace(
        classifier.quality(scored.filter("data_role = 'test'"), probability_col)
    )
    return scored


def learn_seen_faces(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    training_ends: datetime = TRAINING_ENDS,
) -> DataFrame:
    """Train a classifier on human labels to predict whether a face is seen, and score every usable check.

    Labels from before ``training_ends`` train the ``model``; later ones are used to evaluate its ``quality``.
    """
    boxes = read_boxes(spark, data_dir)
    valid_checks = checkpoint(usable_checks(read_checks(spark, data_dir), boxes))
    is_before_cutoff = (
        f"unix_micros(checked_at) < {int(training_ends.timestamp() * 1_000_000)}"
    )
    dataset = features.build_check_features(
        valid_checks, BoxIndex(solid_boxes(boxes))
    ).selectExpr(
        "*",
        "seen AS label",
        f"CASE WHEN seen IS NULL THEN 'unlabelled' WHEN {is_before_cutoff} THEN 'train' ELSE 'test' END AS data_role",
    )
    scored = _fit_and_score(
        checkpoint(dataset),
        list(features.CHECK_FEATURES),
        "seen_probability",
        Output(spark, out_dir),
    )
    return scored.selectExpr("check_id", "data_role", "seen_probability")


def learn_occlusion_surrogate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a fast surrogate model for the line-of-sight rule, and score both training and held-out scenes.

    Every fifth scene is held out as the test set. Writes the ``model`` and its test metrics (``quality``).
    """
    views = load_stored_views(spark, data_dir)
    visibility_df = checkpoint(judge(views, OcclusionRules.LINE_OF_SIGHT))
    dataset = features.build_face_features(visibility_df, views.boxes).selectExpr(
        "*",
        f"NOT {in_mask('seen')} AS label",
        "IF(scene_id % 5 = 0, 'test', 'train') AS data_role",
    )
    scored = _fit_and_score(
        dataset,
        list(features.FACE_FEATURES),
        "hidden_probability",
        Output(spark, out_dir),
    )
    return scored.selectExpr(
        "viewer_id", "box_id", FACE_NAME_COLUMN, "data_role", "hidden_probability"
    )


def learn_missing_heights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing ``z_max`` values, without which a box's side faces occlude nothing.

    Every tenth box is held out as the test set. Writes all ``boxes``, with imputed values
    flagged by ``z_max_predicted``.
    """
    has_valid_base = (
        f"{filled(*BOX_COORDINATES[:-1])} AND coalesce(z_max >= z_min, true)"
    )
    role_expr = "CASE WHEN z_max IS NULL THEN 'missing' WHEN box_id % 10 = 0 THEN 'test' ELSE 'train' END AS data_role"
    boxes = read_boxes(spark, data_dir)
    dataset = boxes.filter(has_valid_base).selectExpr("*", role_expr)
    predictions = checkpoint(
        heights.predict_top_heights(dataset, dataset.filter("data_role = 'train'"))
    )
    Output(spark, out_dir).table("boxes").replace(
        union([predictions, boxes.filter(f"NOT ({has_valid_base})")]).selectExpr(
            "box_id AS id",
            "scene_id",
            *BOX_COORDINATES[:-1],
            "coalesce(z_max, predicted_z_max) AS z_max",
            "data_role <=> 'missing' AS z_max_predicted",
        )
    )
    return predictions.selectExpr("box_id", "data_role", "predicted_z_max")


def cluster_viewpoints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, count: int = 4
) -> DataFrame:
    """Cluster each scene's recorded eye positions and write the centroids as ``viewers``."""
    points = checkpoint(
        filter_located_eyes(read_points(spark, data_dir)).selectExpr(
            "point_id", "scene_id", *AXES
        )
    )
    centroids = viewpoints.typical_viewpoints(points, count)
    exploded_centroids = centroids.selectExpr(
        "scene_id", "posexplode(centres)"
    ).selectExpr("scene_id", "col.*", "pos + 1 AS viewpoint_no")
    Output(spark, out_dir).table("viewers").replace(
        assign_ids(exploded_centroids, ["scene_id", "viewpoint_no"])
    )
    return viewpoints.with_nearest_viewpoint(points, centroids).drop(*AXES)
