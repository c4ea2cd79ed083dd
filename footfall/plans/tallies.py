"""Daily metrics collected with ``DataFrame.observe`` during a write, avoiding a second scan of the data."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array_position, col, element_at, expr, lit

from footfall.runtime import create_values_df


class DailyMetrics:
    """Sums named SQL expressions for each of the given ``days``, using the date column ``by``.

    Every row is compared with every day, so this scales to weeks of data but not years. Each instance observes a
    single write and must be applied after that write's last shuffle.
    """

    def __init__(self, by: str, days: Collection[date], **summands: str) -> None:
        # Use a placeholder date if there are no days: at least one sum is needed to infer each metric's type.
        self._by = by
        self._days = sorted(set(days)) or [date(1970, 1, 1)]
        self._summands = summands
        self._observation = Observation()

    def __call__(self, rows: DataFrame) -> DataFrame:
        """Return ``rows`` unchanged, with the observation attached."""

        def build_daily_sums_sql(summand: str) -> str:
            return ", ".join(
                f"nvl(sum(if({self._by} = DATE '{day}', {summand}, NULL)), 0)"
                for day in self._days
            )

        metrics = (
            expr(f"array({build_daily_sums_sql(summand)}) AS {name}")
            for name, summand in self._summands.items()
        )
        return rows.observe(self._observation, *metrics)

    def add_to(self, days: DataFrame) -> DataFrame:
        """Add the observed sums for each ``day`` as columns. Call this only after the write has finished."""
        day_index = array_position(lit(self._days), col("day")).cast("int")
        array_exprs = {
            name: f"array({', '.join(map(_to_sql_literal, sums))})"
            for name, sums in self._observation.get.items()
        }
        return days.withColumns(
            {
                name: element_at(expr(array_expr), day_index)
                for name, array_expr in array_exprs.items()
            }
        )


def build_metrics_table(
    spark: SparkSession, days: Collection[date], *daily_metrics: DailyMetrics
) -> DataFrame:
    """Return one row per ``day``, with a column for each observed metric."""
    metrics_df = create_values_df(spark, "day", "date", days)
    for metrics in daily_metrics:
        metrics_df = metrics.add_to(metrics_df)
    return metrics_df


def _to_sql_literal(number: float) -> str:
    return f"{number}{'L' if isinstance(number, int) else 'D'}"
