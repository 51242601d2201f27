"""Raw seasonal report files (CSV) read into the ``report_lines`` shape.

Each report file is small (a title, a season sub-header, a header row and a
few dozen crop lines), so a file is one text value. It is cut into records with
their 1-based positions: a line break between quote marks belongs to its cell and
ends no record. Every cell stays text; cleaning happens in ingest. The year of
each file comes from the manifest, not from its name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropgap import schemas

# The seven positional columns of a report line.
CELLS = ["category", "crop", "msp", "kharif_price", "kharif_arrival", "rabi_price", "rabi_arrival"]
_CELL_SCHEMA = ", ".join(f"{c} string" for c in CELLS)


# Stands for "" while a record is parsed; the parser would make it null, like an empty cell.
_QUOTED_EMPTY = "\0"
# A record runs to the first line break outside quote marks. A quote mark that is
# never closed takes in the rest of the file.
_RECORD = r'(?:[^"\n]++|"[^"]*+(?:"|\z))*+(?:\n|\z)'


def read_report_csv(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """The lines of the given CSV report files; see :func:`report_lines`."""
    return report_lines(spark.read.text(paths, wholetext=True)
                        .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("text")))


def report_lines(texts: DataFrame) -> DataFrame:
    """One row per record of CSV texts ``(file_name, text)``: file name, 1-based position, 7 cells.

    An empty cell is null, and ``""`` is empty text. Empty lines count but give no row.
    """
    records = texts.select("file_name", F.posexplode(F.regexp_extract_all("text", F.lit(_RECORD), F.lit(0))).alias("pos", "record"))
    records = records.withColumn("record", F.regexp_replace("record", r"\r?\n\z", "")).where(F.col("record") != "")
    parsed = records.select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"),
        F.from_csv("record", F.lit(_CELL_SCHEMA), {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                                                   "multiLine": "true", "lineSep": "\n", "emptyValue": _QUOTED_EMPTY}).alias("c"))
    cells = {c: F.when(F.col(f"c.{c}") == _QUOTED_EMPTY, "").otherwise(F.col(f"c.{c}")) for c in CELLS}
    return parsed.select("file_name", "line_no", *[value.alias(c) for c, value in cells.items()]) \
        .select(*schemas.REPORT_LINES.fieldNames())
