"""Small input tables for the tests. All rows are synthetic, including the invalid values and malformed lines."""

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sightline.functions.faces import FACE_CORNERS, FACE_NAMES
from sightline.operators.visibility import REPORT_COLUMNS
from sightline.sources.tables import SCHEMAS, table_path

START_TIME = datetime(2025, 3, 21, 22, 58, tzinfo=timezone.utc)
REPORT_HEADER = ",".join(REPORT_COLUMNS)
UNIT_BOX = (0, 0, 0, 1, 1, 1)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
_NOT_FINITE = (None, math.nan, math.inf, -math.inf)
_EDGE_CASE_NUMBERS = (None, "", "  ", " 2 ", "+2.", ".5", "3E0", "-0")
_INVALID_NUMBERS = (
    "NaN",
    "Infinity",
    "1e999",
    "1,5",
    "2.5d",
    "0x1A",
    "１２",
    "2\t",
    "2\n",
    ".",
    "1e",
    "n/a",
)


def at(seconds: float) -> datetime:
    """Return the timestamp the given number of seconds after START_TIME."""
    return START_TIME + timedelta(seconds=seconds)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables as Parquet from rows in schema column order. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), table_path(str(data_dir), name)
        )
    return str(data_dir)


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Convert rows to an Arrow table using the named table's schema."""
    schema = pa.schema(
        (column, _ARROW_TYPES[sql_type])
        for column, sql_type in map(str.split, SCHEMAS[name].split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def get_face_corners(box: tuple, face: str) -> list:
    """Return the coordinates of a face's four corners as a flat list of twelve values."""
    return [
        box[axis + 3 * int(digit)]
        for corner in FACE_CORNERS[face]
        for axis, digit in enumerate(corner)
    ]


_EDGE_CASE_BOXES = {
    "a pile": [(1, 4, 4, 0, 6, 5, 6)] * 12,
    "a pile without tops": [(1, -3, 1, 0, -2, 2, None)] * 5,
    "a stack": [(1, -6, -6, level, -4, -4, level + 1) for level in range(6)],
    "a slab": [(1, -20, -20, -1, 20, 20, 0)],
    "a long wall": [(1, -30, 9, 0, 30, 9.25, 2)],
    "a stray": [(1, 900, -700, 0, 902, -699, 80)],
    "a point at the default eye": [(2, 3, 3, 5, 3, 3, 5)],
    "no coordinates": [(2, *[None] * 6)],
    "twins but for the sign of zero": [(3, -0.0, 0, 0, 1, 1, 1), (3, *UNIT_BOX)],
}
_CANOPY = (400, 1, 2, 2, 7, 4, 4, 8)
_EDGE_CASE_EYES = {
    "inside, under and over the pile": [(5, 4.5, 3), (5, 4.5, -3), (5, 4.5, 20)],
    "on a corner": [(4, 4, 6)],
    "far away": [(-400, 0, 25)],
    "at one place": [(0, 0, 1.5)] * 2,
    "nowhere": [(1, None, 2), (1, math.nan, 2)],
}


class EdgeCaseTables:
    """Seeded table generator that uses a coarse grid and produces frequent ties, touching boxes and dirty data.

    Scene 1 is the largest. The edits delete all boxes in scene 7. Scene 8 has no viewers, and scene 9 has no boxes.
    """

    def __init__(self, seed: int):
        self.dice = random.Random(seed)
        self.boxes = self._boxes()

    def write(self, data_dir: Path) -> str:
        """Write the tables and return their directory."""
        scene_kinds = {
            1: "town",
            2: " Town ",
            3: "YARD",
            4: "",
            5: None,
            6: "yard",
            9: "interior",
            10: "terrain",
        }
        return write_tables(
            data_dir,
            scenes=[
                (scene_id, self.dice.choice(["Østerby", None]), kind)
                for scene_id, kind in scene_kinds.items()
            ],
            boxes=self.boxes,
            viewers=self._viewers(),
            view_runs=self._resend([self._run(run_id) for run_id in range(1, 41)]),
            box_uploads=self._resend(self._uploads()),
            box_edits=self._resend(self._edits()),
            track_points=self._resend(self._points()),
            sight_checks=self._resend(self._checks()),
            report_files=[
                (i, i % 2, f"export {i}.csv", None if i == 5 else at(i // 3))
                for i in range(1, 13)
            ],
            report_lines=self._resend(
                [line for file_id in range(1, 15) for line in self._report(file_id)]
            ),
        )

    def _sometimes(self, value, alternatives, probability: float = 0.03):
        return (
            self.dice.choice(alternatives)
            if self.dice.random() < probability
            else value
        )

    def _resend(self, rows: list) -> list:
        rows = rows + self.dice.choices(rows, k=len(rows) // 8)
        return self.dice.sample(rows, len(rows))

    def _with_ids(self, rows: list) -> list:
        return [
            (row_id, *row)
            for row_id, row in zip(self.dice.sample(range(1, 400), len(rows)), rows)
        ]

    def _box(self, radius: int = 4) -> tuple:
        min_corner = [self.dice.randint(-radius, radius) for _ in "xy"] + [
            self.dice.choice((0, 0, 0, 1, 2, -1))
        ]
        sizes = [
            self._sometimes(self.dice.randint(1, max_size), (0, -1, -2))
            for max_size in (3, 3, 4)
        ]
        return (*min_corner, *(start + size for start, size in zip(min_corner, sizes)))

    def _dirty(self, values: tuple) -> tuple:
        return tuple(self._sometimes(value, _NOT_FINITE, 0.015) for value in values)

    def _eye(self, radius: int = 6) -> tuple:
        x, y = (self.dice.randint(-2 * radius, 2 * radius) / 2 for _ in "xy")
        return x, y, self.dice.choice((-2, 0, 0.5, 1, 2, 3, 5, 9, 30))

    def _as_text(self, values: tuple, dirty_rate: float) -> list:
        texts = [
            self.dice.choice(("{:g}", "{:.1f}", "{:E}")).format(value)
            for value in values
        ]
        return [
            self._sometimes(text, _EDGE_CASE_NUMBERS + _INVALID_NUMBERS, dirty_rate)
            for text in texts
        ]

    def _boxes(self) -> list:
        boxes = [box for edge_case in _EDGE_CASE_BOXES.values() for box in edge_case]
        boxes += [(1, *self._dirty(self._box(18))) for _ in range(110)]
        boxes += [
            (scene_id, *self._dirty(self._box()))
            for scene_id in range(2, 9)
            for _ in range(self.dice.randint(1, 16))
        ]
        return [*self._with_ids(boxes), _CANOPY]

    def _viewers(self) -> list:
        viewers = [
            (1, *eye) for edge_case in _EDGE_CASE_EYES.values() for eye in edge_case
        ]
        viewers += [(1, *self._eye(18)) for _ in range(3)]
        for scene_id in (2, 3, 4, 5, 6, 7, 9):
            viewers += [
                (scene_id, *self._dirty(self._eye()))
                for _ in range(self.dice.randint(1, 7))
            ]
        return self._with_ids(viewers)

    def _run(self, run_id: int) -> tuple:
        rule_set = self.dice.choice(("both", "los", "los", None, "LOS", ""))
        return (
            run_id,
            self.dice.randint(1, 10),
            rule_set,
            *self._as_text(self._eye(), 0.2),
            at(run_id),
        )

    def _uploads(self) -> list:
        rows = [
            (
                upload_id,
                row_no,
                self._sometimes(scene_id, (4, 11)),
                *self._as_text(self._box(), 0.03),
                at(upload_id // 2),
            )
            for upload_id, scene_id, num_rows in (
                (1, 1, 60),
                (2, 2, 8),
                (3, 2, 9),
                (4, 3, 1),
                (5, 12, 7),
            )
            for row_no in range(1, num_rows + 1)
        ]
        invalid_upload = [(6, 1, 5, "junk", *"00111", at(9))]
        duplicate_boxes = [(7, row_no, 6, *"000111", at(9)) for row_no in range(1, 7)]
        return rows + invalid_upload + duplicate_boxes

    def _edit(self, edit_id: int, box_id: int, scene_id: int) -> tuple:
        op = self._sometimes(
            self.dice.choice(("insert", "update", "delete")),
            ("UPDATE", "move", None),
            0.1,
        )
        box = [None] * 6 if op == "delete" else self._dirty(self._box())
        edited_at = self._sometimes(at(self.dice.randint(0, 5)), [None])
        return (
            edit_id,
            self._sometimes(box_id, [None]),
            self._sometimes(scene_id, (2, 9), 0.15),
            op,
            *box,
            edited_at,
            at(edit_id),
        )

    def _edits(self) -> list:
        targets = [box[:2] for box in self.dice.sample(self.boxes, 25)] + [
            (500 + i, i) for i in range(1, 10)
        ]
        deleted_ids = [
            box_id for box_id, scene_id, *_ in [*self.boxes, *targets] if scene_id == 7
        ]
        deletes = [
            (100 + i, box_id, 7, "delete", *[None] * 6, at(9), at(9))
            for i, box_id in enumerate(deleted_ids)
        ]
        return [
            self._edit(edit_id, *self.dice.choice(targets)) for edit_id in range(1, 90)
        ] + deletes

    def _points(self) -> list:
        points = []
        for track_id, num_points in enumerate((70, 1, 9, 12, 15, 6, 10, 8, 3), start=1):
            (x, y, z), elapsed = self._eye(), 0
            for _ in range(num_points):
                x = x + self.dice.choice((-1, 0, 0.5, 1))
                y = y + self.dice.choice((-1, 0, 1))
                elapsed += self.dice.choice((0, 1.25, 5, 5, 20, 20, 60, 60.000001, 900))
                scene_id = self._sometimes(track_id, (1, 2))
                eye = self._dirty((self._sometimes(x, (700, -90)), y, z))
                points.append(
                    (
                        track_id,
                        scene_id,
                        *eye,
                        self._sometimes(at(elapsed), [None]),
                        at(elapsed),
                    )
                )
        return self._with_ids(points)

    def _check(self, check_id: int) -> tuple:
        box_id = self._sometimes(self.dice.choice(self.boxes)[0], (None, 999))
        face = self._sometimes(self.dice.choice(FACE_NAMES), ("Top", " left", None))
        eye = self._dirty(self._eye(self._sometimes(8, [300], 0.1)))
        return (
            check_id,
            box_id,
            face,
            *eye,
            at(30 * check_id),
            self.dice.choice((True, False, None)),
        )

    def _checks(self) -> list:
        vertical_checks = [
            (1000 + i, _CANOPY[0], face, 3, 3, z, START_TIME, True)
            for i, (face, z) in enumerate(
                (("bottom", 1), ("bottom", 7.5), ("top", 1), ("bottom", 9))
            )
        ]
        return [self._check(check_id) for check_id in range(1, 260)] + vertical_checks

    def _report_row(self, box_id: int, box: tuple, face: str, eye: tuple) -> dict:
        fields = [
            self._sometimes(str(box_id), ("-1", " 2", "9" * 19, "007")),
            self._sometimes(face, ("Top", "", ' a "b", c ')),
            *self._as_text((*get_face_corners(box, face), *eye), 0.004),
            self.dice.choice(("true", "TRUE", "false", "t", " true", "")),
        ]
        return dict(zip(REPORT_COLUMNS, fields))

    def _report(self, file_id: int) -> list:
        """Generate the lines of a CSV report.

        Every third file has reordered and extra columns, every fourth quotes all fields, and file 7 is missing a column.
        """
        columns, extra_fields = [
            name for name in REPORT_COLUMNS if (file_id, name) != (7, "viewer_z")
        ], {}
        if file_id % 3 == 0:
            columns, extra_fields = self.dice.sample(columns, len(columns)), {
                "x1": "shadowed",
                "note": 'said "hi", twice',
            }

        def format_csv_line(fields: list) -> str:
            return ",".join(
                _format_csv_field(field or "", always_quoted=file_id % 4 == 0)
                for field in fields
            )

        lines, eyes = [format_csv_line([*extra_fields, *columns])], [
            self._eye(),
            self._eye(),
        ]
        for box_id in range(1, 30 if file_id == 1 else self.dice.randint(3, 6)):
            box = UNIT_BOX if box_id > 24 else self._box()
            for face in FACE_NAMES:
                row = self._report_row(
                    box_id, box, face, self._sometimes(eyes[0], eyes, 0.2)
                )
                line = format_csv_line(
                    [*extra_fields.values(), *(row[column] for column in columns)]
                )
                malformed_lines = (
                    None,
                    "",
                    line[:30],
                    line + ',"',
                    line + ',a"b',
                    line + ",more",
                    lines[0],
                    "(9 rows)",
                )
                lines += [
                    self._sometimes(line, malformed_lines, 0.05)
                ] * self._sometimes(1, (2, 4), 0.1)
        header, *body = [
            (file_id, line_no, line) for line_no, line in enumerate(lines, start=1)
        ]
        return {10: body, 11: [header], 14: [(file_id, 1, None), *body]}.get(
            file_id, [header, *body]
        )


def _format_csv_field(text: str, always_quoted: bool) -> str:
    return (
        '"' + text.replace('"', '""') + '"'
        if always_quoted or set(text) & set('",')
        else text
    )
