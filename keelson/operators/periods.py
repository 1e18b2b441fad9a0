"""Trailing periods for KPI reporting."""

from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, explode, lit, sequence

from keelson.functions.columns import constant_map
from keelson.functions.dates import between_days, on_or_after, get_reporting_day
from keelson.operators.events import constant_rows, union_by_name

# Days from the start of each period to the reporting day. The reporting day itself is usually
# incomplete, so the daily period spans 2 dates, the weekly 8 and the monthly 31.
LOOKBACK_DAYS = {"daily": 1, "weekly": 7, "monthly": 30}


class Periods:
    """Open-ended lookback periods relative to ``as_of``. Later dates are also included."""

    def __init__(
        self,
        as_of: date | None,
        lookback_days: Mapping[str, int] | Mapping[int, int] = LOOKBACK_DAYS,
        label_col: str = "period",
    ):
        as_of = get_reporting_day(as_of)
        start_dates = {
            label: as_of - timedelta(days) for label, days in lookback_days.items()
        }
        self._column = label_col
        self._earliest = min(start_dates.values())
        self._each_period = explode(constant_map(start_dates)).alias(
            label_col, "period_start"
        )

    @classmethod
    def of_days(cls, as_of: date | None, lookback_days: Iterable[int]) -> Self:
        """Create periods labeled by their lookback length in a ``days`` column."""
        return cls(as_of, {days: days for days in lookback_days}, "days")

    def recent(self, events: DataFrame) -> DataFrame:
        """Keep events that fall in any period. The filter is pushed down to the scan."""
        return events.filter(on_or_after(self._earliest))

    def label(self, df: DataFrame, date_col: str) -> DataFrame:
        """Explode each row into one per period containing its date, adding ``period_start``."""
        return df.select("*", self._each_period).filter(
            col(date_col) >= col("period_start")
        )

    def totals(self, df: DataFrame, date_col: str, *agg_exprs: Column) -> DataFrame:
        """Aggregate ``df`` by period, including empty periods.

        Every period gets a placeholder row of nulls, so ``agg_exprs`` must ignore nulls: count a
        column, not ``*``.
        """
        labeled_df = union_by_name(
            [self.label(df, date_col), self.blanks(df.sparkSession)]
        )
        return labeled_df.groupBy(self._column).agg(*agg_exprs)

    def blanks(self, spark: SparkSession) -> DataFrame:
        """Return one placeholder row per period, to union with data that may have empty periods."""
        return constant_rows(spark, self._each_period)


class HistoricalPeriods:
    """Periods for each reporting day in a range. Unlike ``Periods``, they end on that day."""

    def __init__(self, first_day: date, last_day: date):
        if last_day < first_day:
            raise ValueError(
                f"The last day, {last_day}, is before the first, {first_day}"
            )
        self.earliest = first_day - timedelta(max(LOOKBACK_DAYS.values()))
        self._first_day = first_day
        self._last_day = last_day

    def covered(self, events: DataFrame) -> DataFrame:
        """Keep events that fall in any period. The filter is pushed down to the scan."""
        return events.filter(between_days(self.earliest, self._last_day))

    def label(self, df: DataFrame, date_col: str) -> DataFrame:
        """Explode each row into one per ``as_of`` and ``period`` containing its date.

        This produces up to 41 copies of a row, so ``df`` should already be aggregated by day.
        """
        return (
            df.select(
                "*", explode(constant_map(LOOKBACK_DAYS)).alias("period", "lookback")
            )
            .withColumn(
                "as_of", explode(sequence(date_col, date_add(date_col, "lookback")))
            )
            .filter(col("as_of").between(self._first_day, self._last_day))
        )

    def blanks(self, spark: SparkSession) -> DataFrame:
        """Return one placeholder row per ``as_of`` and ``period``, to fill gaps in aggregates."""
        reporting_days = sequence(lit(self._first_day), lit(self._last_day))
        return constant_rows(spark, explode(reporting_days).alias("as_of")).withColumn(
            "period", explode(lit(list(LOOKBACK_DAYS)))
        )
