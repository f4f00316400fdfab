"""Gap filling for daily and monthly time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, lead, posexplode, sequence, when


def fill_gaps(
    series: DataFrame, keys: Sequence[str], date_col: str, unit: str
) -> DataFrame:
    """Add a row of zeros for each ``unit`` (day or month) missing between a key's dates.

    ``series`` has one row per key and date, so the date range bounds each window partition's size.
    """
    step = expr(f"INTERVAL 1 {unit}")
    next_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    dates = sequence(
        col(date_col), coalesce((next_date - step).cast("date"), date_col), step
    )
    metric_cols = [
        column for column in series.columns if column not in (*keys, date_col)
    ]
    return (
        series.withColumn("_dates", dates)
        .select(*keys, *metric_cols, posexplode("_dates").alias("_offset", date_col))
        .withColumns(
            {c: when(col("_offset") == 0, col(c)).otherwise(0) for c in metric_cols}
        )
        .select(series.columns)
    )
