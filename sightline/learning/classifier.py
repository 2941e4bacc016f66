"""Logistic regression on named feature columns, with a boolean ``label``."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from sightline.functions.numbers import literal
from sightline.operators.frames import aggregate, union

_SCORE_BINS = 10_000


def clip_features(features: dict[str, str]) -> list[str]:
    """Return select expressions that clip features to a finite range, so one outlier box cannot skew the fit."""
    return [
        f"greatest(least(nanvl(coalesce(double({expr}), 0D), 0D), 20D), -20D) AS {name}"
        for name, expr in features.items()
    ]


def fit(examples_df: DataFrame, feature_cols: Sequence[str]) -> PipelineModel:
    """Fit a model. One all-zero example per label acts as a prior, so empty or single-class input also works."""
    prior_df = examples_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", *(f"0D AS {f}" for f in feature_cols)
    )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    train_df = assembler.transform(
        union(
            [examples_df.selectExpr("double(label) AS label", *feature_cols), prior_df]
        )
    )
    return PipelineModel(
        [
            assembler,
            LogisticRegression(maxIter=15, regParam=1e-4, tol=1e-4).fit(train_df),
        ]
    )


def score(model: PipelineModel, df: DataFrame, score_col: str) -> DataFrame:
    """Add the positive-class probability, rounded to six decimals, using SQL arithmetic on the feature columns."""
    assembler, regression = model.stages
    terms = [
        f"{literal(weight)} * {f}"
        for f, weight in zip(assembler.getInputCols(), regression.coefficients)
    ]
    log_odds = " + ".join([literal(regression.intercept), *terms])
    return df.selectExpr(
        "*", f"rint(1e6D / (1 + exp(-({log_odds})))) / 1e6D AS {score_col}"
    )


def quality(scored_df: DataFrame, score_col: str) -> DataFrame:
    """Return one row with the number of ``examples``, the area under the ROC curve and the accuracy.

    Scores are first aggregated into a fixed number of bins, so only the bins need sorting.
    """
    histogram_df = aggregate(
        scored_df.selectExpr("label", f"floor({score_col} * {_SCORE_BINS}) AS bin"),
        ["bin"],
        "double(count_if(label)) AS yes",
        "double(count_if(NOT label)) AS no",
    )
    return histogram_df.selectExpr(
        "*", "sum(no) OVER (ORDER BY bin) - no / 2 AS beaten"
    ).selectExpr(
        "bigint(coalesce(sum(yes + no), 0)) AS examples",
        "try_divide(sum(yes * beaten), sum(yes) * sum(no)) AS area_under_roc",
        f"try_divide(sum(IF(2 * bin >= {_SCORE_BINS}, yes, no)), sum(yes + no)) AS accuracy",
    )
