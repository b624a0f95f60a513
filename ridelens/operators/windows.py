"""Window computations over report rows.

Both run over aggregated rows (one per city, band or payment type), so an
unpartitioned window, which gathers its input into one partition, sees a
few dozen rows. Never apply them to trip rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.exact import percent_half_up


def share_of_total(report: DataFrame, value: str = "trip_count", out: str = "share_pct", places: int = 2) -> DataFrame:
    """Add each row's percentage of the column total, rounded half-up."""
    total = F.sum(value).over(Window.partitionBy())
    return report.withColumn(out, percent_half_up(F.col(value), total, places))


def rank_by(report: DataFrame, value: str = "trip_count", out: str = "rank") -> DataFrame:
    """Add a rank by `value`, largest first: 1 + the number of rows with a
    strictly larger value, so ties share a rank and leave a gap."""
    return report.withColumn(out, F.rank().over(Window.orderBy(F.desc(value))))
