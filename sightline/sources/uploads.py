"""Parsing and validation of raw box uploads, which have string coordinates and no box ids."""

from pyspark.sql import DataFrame

from sightline.functions.faces import BOX_COORDINATES
from sightline.functions.numbers import (
    first_matching_label,
    is_invalid_number,
    parse_decimal,
)
from sightline.scratch import checkpoint

_LINEAGE_COLUMNS = ("upload_id", "row_no", "scene_id", "uploaded_at")


class ParsedUploads:
    """Uploaded rows, deduplicated and split into valid boxes and rejected rows.

    Blank coordinates are parsed as null. A row is rejected if any non-blank coordinate is not a finite decimal.
    """

    def __init__(self, raw_df: DataFrame):
        parsed_df = raw_df.distinct().selectExpr(
            "*",
            *(f"{parse_decimal(name)} AS parsed_{name}" for name in BOX_COORDINATES),
        )
        bad_column_expr = first_matching_label(
            {name: is_invalid_number(f"parsed_{name}") for name in BOX_COORDINATES}
        )
        self.rows = checkpoint(
            parsed_df.selectExpr(
                *_LINEAGE_COLUMNS,
                f"{bad_column_expr} AS bad_column",
                f"IF(bad_column IS NULL, NULL, struct({', '.join(BOX_COORDINATES)})) AS text",
                *(
                    f"IF(bad_column IS NULL, parsed_{name}, NULL) AS {name}"
                    for name in BOX_COORDINATES
                ),
            )
        )

    def accepted(self) -> DataFrame:
        """Return the valid rows with numeric coordinates."""
        return self.rows.filter("bad_column IS NULL").selectExpr(
            *_LINEAGE_COLUMNS, *BOX_COORDINATES
        )

    def rejected(self) -> DataFrame:
        """Return the invalid rows with their original text. ``bad_column`` names the first invalid column."""
        return self.rows.filter("bad_column IS NOT NULL").selectExpr(
            *_LINEAGE_COLUMNS, "text.*", "bad_column"
        )
