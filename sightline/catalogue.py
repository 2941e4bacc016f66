"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from sightline.plans import (
    box_tables,
    coverage,
    estimates,
    explanations,
    exported_reports,
    geometry,
    handover,
    moving_viewers,
    occlusion,
    predictions,
    rendering,
    reports,
    requests,
    sight_checks,
    structure,
    true_sight,
)
from sightline.streaming import imports, tracks
from sightline.streaming import reports as live_reports

_MODULES = (
    reports,
    requests,
    box_tables,
    geometry,
    occlusion,
    coverage,
    explanations,
    sight_checks,
    moving_viewers,
    true_sight,
    structure,
    exported_reports,
    rendering,
    handover,
    estimates,
    predictions,
    live_reports,
    tracks,
    imports,
)

# A job is any public function defined in these modules whose first two parameters are spark and data_dir.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}

# Jobs that take an input path instead of a data directory.
FILE_JOBS: dict[str, Callable[..., DataFrame]] = {
    "import_csv_files": handover.import_csv_files,
    "publish_boxes": handover.publish_boxes,
}
