"""Tests for reading and writing CSV reports. The malformed lines are synthetic test data."""

import csv
from pathlib import Path
from urllib.parse import urlparse

import pytest

from sightline.operators.copies import split_possible_duplicates, deduplicate_rows
from sightline.operators.visibility import REPORT_COLUMNS
from sightline.plans import exported_reports, reports
from sightline.settings import BROADCAST_ROWS
from sightline.sources.archive import ReportArchive
from sightline.sources.report_csv import parse_reports
from sightline.sources.store import Output, Table
from sightline.sources.tables import read_table
from tests.comparing import assert_same_rows
from tests.tables import REPORT_HEADER, write_tables


def line(box_id="1", face="top", x1="0", visible="true") -> str:
    return ",".join([box_id, face, x1, *["1"] * 14, visible])


def read_csv_lines(table: Table) -> list[str]:
    """Concatenate the CSV files of a table's latest part in filename order, keeping a single header."""
    files = [
        path.read_text().splitlines()
        for path in sorted(Path(urlparse(table.latest_folder()).path).glob("*.csv"))
    ]
    (header,) = {lines[0] for lines in files}
    return [header, *(text for lines in files for text in lines[1:])]


def test_lines_are_parsed_or_rejected_with_reason(spark, tmp_path, out_dir):
    valid_lines = {
        line(visible="TRUE"): (1, "top", 0.0, True),
        line(visible="t"): (1, "top", 0.0, False),
        line(visible=" true"): (1, "top", 0.0, False),
        line(box_id="007", face="", x1=" ", visible=""): (7, "", None, False),
        line(face='" a, ""b"""', x1='" +2.5E1 "')
        + ",extra": (1, ' a, "b"', 25.0, True),
        line() + ',"' + 'long "" ' * 20_000 + '"': (1, "top", 0.0, True),
    }
    invalid_lines = {
        None: "no_text",
        line() + ',"open': "bad_quoting",
        line(face='a"b'): "bad_quoting",
        "1,top,0": "missing_field",
        REPORT_HEADER: "bad_box_id",
        line(box_id="-1"): "bad_box_id",
        line(x1='"1,5"'): "bad_number",
        line(x1="2.5d"): "bad_number",
        line(x1="-1e999"): "number_too_large",
    }
    lines = [
        (1, line_no, text)
        for line_no, text in enumerate(
            [REPORT_HEADER, *valid_lines, *invalid_lines], start=1
        )
    ]
    lines += [(2, 2, line(x1="2")), (3, 1, "box_id,face"), (3, 2, line(x1="3"))]
    parsed_df = exported_reports.read_report_csv(
        spark, write_tables(tmp_path / "in", report_lines=lines * 2), out_dir
    )
    assert [
        (r.box_id, r.face, r.x1, r.visible)
        for r in parsed_df.orderBy("line_no").collect()
    ] == list(valid_lines.values())
    rejected = Output(spark, out_dir).table("rejected_lines").latest().collect()
    assert len(rejected) == len(invalid_lines) + 2
    assert {r.line_text: r.reason for r in rejected} == invalid_lines | {
        line(x1="2"): "no_header",
        line(x1="3"): "bad_header",
    }


def test_exported_report_is_complete_sorted_and_overwritten_on_rerun(
    spark, awkward_dir, out_dir
):
    reports.visibility_at(spark, awkward_dir, out_dir)
    result_df = reports.visibility_at(
        spark, awkward_dir, out_dir, position=(0.1, -1e-7, 1 / 3)
    )
    header, *lines = read_csv_lines(Output(spark, out_dir).csv("report"))
    assert header == REPORT_HEADER
    written_rows = [
        (
            int(box_id),
            face,
            *(float(n) if n else None for n in numbers),
            {"true": True, "false": False}[flag],
        )
        for box_id, face, *numbers, flag in csv.reader(lines)
    ]
    assert written_rows == sorted(map(tuple, result_df.collect()))
    assert {row[14:17] for row in written_rows} == {(0.1, -1e-7, 1 / 3)}


def test_canonical_csv_round_trips(strained_spark, awkward_dir, tmp_path, out_dir):
    original = exported_reports.write_report_csv(
        strained_spark, awkward_dir, out_dir
    ).toArrow()
    header, *written_lines = read_csv_lines(
        Output(strained_spark, out_dir).csv("reports")
    )
    row_keys = sorted(
        zip(original["file_id"].to_pylist(), original["row_no"].to_pylist())
    )
    lines = [
        (file_id, row_no + 1, text)
        for (file_id, row_no), text in zip(row_keys, written_lines, strict=True)
    ]
    lines += [(file_id, 1, header) for file_id, row_no in row_keys if row_no == 1]
    assert header == REPORT_HEADER
    round_trip_dir = write_tables(tmp_path / "again", report_lines=lines)
    round_trip_df = exported_reports.read_report_csv(strained_spark, round_trip_dir)
    assert_same_rows(
        round_trip_df.selectExpr(
            "file_id", "line_no - 1 AS row_no", *REPORT_COLUMNS
        ).toArrow(),
        original,
    )
    assert_same_rows(
        exported_reports.write_report_csv(strained_spark, round_trip_dir).toArrow(),
        original,
    )


def test_archive_lookup_returns_ordered_rows_without_duplicates_after_rerun(
    spark, awkward_dir, out_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 12)
    exported_reports.write_report_csv(session, awkward_dir, out_dir)
    rows = (
        exported_reports.write_report_csv(session, awkward_dir, out_dir)
        .orderBy("row_no")
        .collect()
    )
    archive = ReportArchive(Output(spark, out_dir), "file_id")
    for file_id in (1, 2, 12, 99):
        assert archive.find(file_id).collect() == [
            row[2:] for row in rows if row.file_id == file_id
        ]
    assert len(archive.locate(1)) > 3 > len(archive.locate(12))


def test_archive_lookup_reads_only_byte_ranges_of_requested_report(
    spark, tmp_path, out_dir, monkeypatch
):
    monkeypatch.setattr("sightline.sources.archive._LINES_PER_RANGE", 40)
    faces = [
        "top",
        "",
        'a "b", c',
        "two\nlines\r\n",
        "\r",
        " é😀 ",
        "\0",
        "\x1f" * 9,
        "#",
        "\\",
        "NA",
    ]
    quoted = ['"' + face.replace('"', '""') + '"' for face in faces]
    lines = [(file_id, 1, REPORT_HEADER) for file_id in range(60)]
    lines += [
        (file_id, i + 2, line(str(i), quoted[i % 11]))
        for file_id in range(60)
        for i in range(file_id * 2)
    ]
    report_df = exported_reports.write_report_csv(
        spark, write_tables(tmp_path / "in", report_lines=lines), out_dir
    )
    expected = [
        row[2:] for row in report_df.filter("file_id = 50").orderBy("row_no").collect()
    ]
    archive = ReportArchive(Output(spark, out_dir), "file_id")
    ranges = archive.locate(50)
    assert len(ranges) > 2 and sum(
        byte_range.size for byte_range in ranges
    ) < 100 * len(expected)
    for path in Path(archive.reports.latest_folder()).glob("*.csv"):
        content = path.read_bytes()
        corrupted = bytearray(b'"' * len(content))
        for _, offset, size in (
            byte_range
            for byte_range in ranges
            if byte_range.address.endswith(path.name)
        ):
            corrupted[offset : offset + size] = content[offset : offset + size]
        path.write_bytes(corrupted)
    assert archive.find(50).collect() == expected and {
        row[1] for row in expected
    } == set(faces)


def make_lines_with_duplicates(spark):
    ids_df = spark.range(
        0, 20_100, 1, spark.sparkContext.defaultParallelism
    ).selectExpr("id % 20000 AS id")
    return ids_df.selectExpr(
        "id % 7 AS file_id", "id DIV 7 AS line_no", "concat('line ', id) AS line_text"
    )


def test_only_possible_duplicates_are_split_off_for_shuffle(spark):
    unique_df, possible_duplicates_df = split_possible_duplicates(
        make_lines_with_duplicates(spark), ["file_id", "line_no"]
    )
    assert 200 <= possible_duplicates_df.count() < 210
    assert unique_df.count() + possible_duplicates_df.count() == 20_100


@pytest.mark.parametrize("filter_words", [1, 200_000])
def test_deduplication_is_exact_regardless_of_filter_saturation(spark, filter_words):
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS.key, filter_words)
    lines_df = make_lines_with_duplicates(session)
    assert_same_rows(
        deduplicate_rows(lines_df, ["file_id", "line_no"]).toArrow(),
        lines_df.distinct().toArrow(),
    )


def test_parsing_is_independent_of_input_partitioning(spark, small_dir):
    lines_df = read_table(spark, small_dir, "report_lines")
    repartitioned_df = lines_df.repartition(spark.sparkContext.defaultParallelism)
    assert lines_df.distinct().count() < lines_df.count()
    assert_same_rows(
        parse_reports(repartitioned_df).toArrow(), parse_reports(lines_df).toArrow()
    )
