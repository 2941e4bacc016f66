"""Read back the side-output tables that jobs persist and compare them with brute-force results."""

import csv

import pytest

from sightline.catalogue import JOBS
from sightline.plans import reports
from sightline.plans.common_sql import format_each
from sightline.sources.store import Output
from tests.test_report_csv import read_csv_lines

_INVALID_EDITS_SQL = """SELECT DISTINCT edit_id,
    CASE WHEN box_id IS NULL THEN 'no_box_id' WHEN edited_at IS NULL THEN 'no_time'
    WHEN op IS NULL OR op NOT IN ('insert', 'update', 'delete') THEN 'unknown_op' END AS reason
    FROM box_edits WHERE reason IS NOT NULL"""
_RING_COORDINATES = [
    (position, corner, axis)
    for position, corner in enumerate((1, 2, 3, 4, 1))
    for axis in "xyz"
]


@pytest.mark.parametrize(
    ("job", "leading"),
    [(reports.visibility_from_viewers, 0), (reports.rebuild_and_report, 1)],
)
def test_csv_contains_returned_rows_in_sorted_order(
    spark, awkward_dir, out_dir, job, leading
):
    result_df = job(spark, awkward_dir, out_dir).drop("viewer_id")
    header, *lines = csv.reader(read_csv_lines(Output(spark, out_dir).csv("report")))
    parsers = (
        [int] * (leading + 1)
        + [str]
        + [float] * 15
        + [{"true": True, "false": False}.__getitem__]
    )
    written_rows = [
        tuple(parse(text) if text else None for parse, text in zip(parsers, fields))
        for fields in lines
    ]

    def sort_key(row: tuple) -> tuple:
        return *row[: leading + 2], *(
            (value is not None, value) for value in row[-4:-1]
        )

    assert header == result_df.columns
    assert written_rows == sorted(map(tuple, result_df.collect()), key=sort_key)
