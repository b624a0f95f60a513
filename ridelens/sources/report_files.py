"""Report files: one headed CSV file per report, in a folder named after
the report below a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ridelens.schema import REPORT_SCHEMAS


class ReportNotFound(LookupError):
    """A requested report does not exist."""


def report_folder(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_report_csv(report: DataFrame, path: str, places: int = 2) -> None:
    """Replace `path` with one headed CSV file holding the report's rows in
    their order. Reports are small (one row per group), so a single writer
    task is right; coalescing keeps the sorted order of the partitions.
    Doubles, already rounded, are written as plain decimals with `places`
    digits instead of Java's exponent form; those that no decimal holds, such
    as an infinite total, as they are."""
    cols = [
        F.coalesce(F.col(f.name).try_cast(f"decimal(38,{places})").cast("string"), F.col(f.name).cast("string")).alias(f.name)
        if isinstance(f.dataType, T.DoubleType)
        else F.col(f.name)
        for f in report.schema.fields
    ]
    (
        report.select(*cols)
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A published report read back with its declared columns; a report
    that was never written is an error."""
    if name not in REPORT_SCHEMAS:
        raise ReportNotFound(f"unknown report {name!r}")
    try:
        report = (
            spark.read.schema(REPORT_SCHEMAS[name])
            .option("header", "true")
            .option("quote", '"')
            .option("escape", '"')
            # An unquoted empty field is NULL, a quoted one empty text, and
            # text may hold line breaks.
            .option("nullValue", "\u0000")
            .option("emptyValue", "")
            .option("multiLine", "true")
            .csv(report_folder(root, name))
        )
        found = bool(report.inputFiles())
    except AnalysisException as e:
        raise ReportNotFound(f"report {name!r} not found under {root}") from e
    if not found:
        raise ReportNotFound(f"report {name!r} not found under {root}")
    return report
