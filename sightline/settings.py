"""Tuning settings read from the session config. They affect execution plans but never results."""

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Setting:
    """A numeric session setting with a default."""

    key: str
    default: int | float

    def of(self, df: DataFrame) -> int | float:
        """Return the effective value in the session of ``df``."""
        return type(self.default)(df.sparkSession.conf.get(self.key, str(self.default)))


# A group that produces more rows than this is treated as skewed and split across tasks.
HOT_GROUP_ROWS = Setting("spark.sightline.hotGroupRows", 50_000)
# Target number of boxes, or box-eye pairs, per task in large jobs.
TASK_ROWS = Setting("spark.sightline.taskRows", 250_000)
# A lookup table is broadcast only if its row count is known and does not exceed this.
BROADCAST_ROWS = Setting("spark.sightline.broadcastRows", 200_000)
# When more boxes than this share a footprint, they are pruned before visibility is computed.
PILE_SIZE = Setting("spark.sightline.pileSize", 500)
# A sector with more boxes than this is divided into cells.
SECTOR_BOXES = Setting("spark.sightline.sectorBoxes", 1500)
# A view with more than VAST_VIEW_BOXES boxes is processed in distance bands about BELT_BOXES boxes deep.
# In smaller views, the extra passes cost more than the occlusion tests they save.
VAST_VIEW_BOXES = Setting("spark.sightline.vastViewBoxes", 5_000_000)
BELT_BOXES = Setting("spark.sightline.beltBoxes", 16)
# A sector with more expired box versions than this is partitioned by time into epochs.
EPOCH_VERSIONS = Setting("spark.sightline.epochVersions", 100)
# In a scene with more viewers than this, viewer-to-viewer sight lines are computed on demand.
MANY_VIEWERS = Setting("spark.sightline.manyViewers", 500)
# Target rows per file written by a stream, which sets the granularity of file skipping in later batches.
FILE_ROWS = Setting("spark.sightline.fileRows", 50_000)
# A CSV report with more rows than this (about 200 MB of text) is gzip-compressed.
PLAIN_REPORT_ROWS = Setting("spark.sightline.plainReportRows", 2_000_000)
# Number of boxes per leaf tile in the box index.
TILE_BOXES = Setting("spark.sightline.tileBoxes", 16)
# A scene with more tiles than this is searched through a hierarchy of coarser tiles.
WIDE_SCENE_TILES = Setting("spark.sightline.wideSceneTiles", 2048)

# The partition count last chosen by ``tune_shuffle_partitions`` and the Spark config overrides it applied.
_TUNED_PARTITIONS = Setting("spark.sightline.fitted.tasks", 0)
_TUNED_SETTINGS_KEY = "spark.sightline.fitted.settings"
_TUNING_LOCK = Lock()


@contextmanager
def unless_set(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a Spark config value for the duration of the context, unless it is already set."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def _get_configured_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def partitions(df: DataFrame) -> int:
    """Return the configured shuffle partitions (else one per core), or the ``tune_shuffle_partitions`` count if larger.

    Box rows are small when shuffled and expand afterwards, so sizing by bytes would give too few partitions.
    """
    return max(_get_configured_partitions(df), _TUNED_PARTITIONS.of(df))


def tune_shuffle_partitions(df: DataFrame, row_count: float) -> None:
    """Scale the partition count of subsequent stages to ``row_count`` so that rows per task stay bounded.

    Spark sizes join and aggregation shuffles only at execution time, so the count stays in the session config of
    ``df`` until the next call. Values set by the caller are not overridden.
    """
    conf = df.sparkSession.conf
    num_partitions = math.ceil(row_count / TASK_ROWS.of(df))
    target_config = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": max(
            num_partitions, int(conf.get("spark.sql.shuffle.partitions"))
        ),
        "spark.sql.files.minPartitionNum": num_partitions,
        # Rows of IDs and bitmasks are ten times larger in memory than in a shuffle.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    }
    with _TUNING_LOCK:
        previous_overrides = json.loads(conf.get(_TUNED_SETTINGS_KEY, "{}"))
        tunable_keys = [
            key
            for key in target_config
            if conf.get(key, None) in (None, previous_overrides.get(key))
        ]
        overrides = (
            {key: str(target_config[key]) for key in tunable_keys}
            if num_partitions > _get_configured_partitions(df)
            else {}
        )
        for key in tunable_keys:
            if key in overrides:
                conf.set(key, overrides[key])
            else:
                conf.unset(key)
        conf.set(_TUNED_SETTINGS_KEY, json.dumps(overrides))
        conf.set(_TUNED_PARTITIONS.key, num_partitions)


def increase_shuffle_partitions(df: DataFrame, row_count: float) -> None:
    """Call ``tune_shuffle_partitions`` only to scale up, so a later step never reduces other steps' parallelism."""
    if row_count > partitions(df) * TASK_ROWS.of(df):
        tune_shuffle_partitions(df, row_count)
