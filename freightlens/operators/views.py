"""Dashboard helpers over finished tables: filter choices, latest period, bar scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.dates import day_text, month_text, period_filter


def dimension_values(datasets: dict[str, DataFrame]) -> DataFrame:
    """Sorted-choice rows: distinct months and days per dataset, with first and last day.

    Each dataset needs a ``day`` column. Values are text (``yyyy-MM`` and
    ``yyyy-MM-dd``); nulls are excluded. First and last day are scalar
    subqueries over the dataset's distinct days.
    """
    parts = []
    for name, df in datasets.items():
        days = df.select("day").filter(F.col("day").isNotNull()).distinct()
        first, last = days.agg(F.min("day")).scalar(), days.agg(F.max("day")).scalar()
        values = days.select(F.explode(F.array(
            F.struct(F.lit("month").alias("kind"), month_text("day").alias("value")),
            F.struct(F.lit("day").alias("kind"), day_text("day").alias("value")),
        )).alias("v")).select("v.*").distinct()
        parts.append(values.select(F.lit(name).alias("dataset"), "kind", "value",
                                   first.alias("first_day"), last.alias("last_day")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def slice_period(df: DataFrame, month: str | None = None, day: str | None = None,
                 **equals: object) -> DataFrame:
    """The rows a dashboard filter selects: a day (over a month, over all
    time) plus equality on any other columns, e.g. ``operation="primary"``,
    ``carrier_name=...`` or ``reason=...``. ``df`` needs ``day``.
    """
    out = df.filter(period_filter("day", month, day))
    for column, value in equals.items():
        if value is not None:
            out = out.filter(F.col(column) == F.lit(value))
    return out


def latest_period(df: DataFrame, level: str = "month") -> DataFrame:
    """Rows of ``df`` in its latest month (or latest day); needs ``day``.

    The latest day is a scalar subquery (a one-row aggregate), so the rows are
    only filtered, never gathered in one task.
    """
    last = df.agg(F.max("day")).scalar()
    if level == "month":
        return df.filter(month_text("day") == month_text(last))
    return df.filter(F.col("day") == last)


def relative_to_max(df: DataFrame, measure: str, label: str | None = None,
                    total_label: str = "TOTAL") -> DataFrame:
    """Add ``pct``: 100 x |measure| / max |measure| over the non-total rows (0 if that is 0)."""
    body = df if label is None else df.filter(
        F.col(label).isNull() | (F.col(label) != F.lit(total_label)))
    top = body.agg(F.max(F.abs(F.col(measure)))).scalar()
    pct = F.when(top > 0, F.lit(100.0) * F.abs(F.col(measure)) / top).otherwise(F.lit(0.0))
    return df.withColumn("pct", pct)
