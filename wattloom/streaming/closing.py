"""Finalize daily windows with per-site event-time watermarks, so one site's lag or bad dates can't affect another."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    coalesce,
    col,
    collect_list,
    datediff,
    expr,
    get,
    greatest,
    inline,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from wattloom.functions.dates import observed_date
from wattloom.operators.daily import DAY_KEY, last_of_day
from wattloom.operators.feed import SERIES_KEY, TIME_ORDER
from wattloom.operators.lookup import LookupTable
from wattloom.runtime import checkpoint, prepare_lookup_table
from wattloom.sources.batch_tables import (
    AppendTable,
    UpsertTable,
    partition_by_day,
    by_site,
)
from wattloom.streaming.progress import (
    ACCEPTED,
    LATE,
    OutcomeCounts,
    reading_outcome,
    tally,
)

DAY_COLUMNS = [*SERIES_KEY, "obs_date", "reading", "observed_at"]
DAY_STATUSES = CLOSED, REVISED, MISSED, OPEN, HELD_BACK = (
    "closed",
    "revised",
    "missed",
    "open",
    "held_back",
)

_WATERMARKS_SCHEMA = "site_id bigint, clock timestamp_ntz, open_dates array<struct<obs_date date, series bigint, latest timestamp_ntz>>"


class DailyWindowFinalizer:
    """Emits each series' last reading of a day to ``closed`` once the site's watermark is ``grace`` past that day.

    ``clocks`` stores each site's watermark (``clock``) and its ``open_dates``. The watermark is the latest event time
    on a valid date. A date is valid if it is at most ``max_jump_days`` ahead of the watermark, or if a quorum (most of
    the site's series) has reported on both that date and a later one. Any other date stays open. A bad date therefore
    closes no windows and isn't dropped, and a site recovering from an outage resumes closing windows a day later.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grace: str = "1 day",
        max_jump_days: int = 1,
    ) -> None:
        self.closed = AppendTable(spark, f"{folder}/days")
        self.late_rows = AppendTable(spark, f"{folder}/late_rows")
        self.clocks = UpsertTable(
            spark,
            f"{folder}/clocks",
            ["site_id"],
            by_site(spark),
            schema=_WATERMARKS_SCHEMA,
        )
        self._open = UpsertTable(
            spark,
            f"{folder}/open_days",
            [*SERIES_KEY, "obs_date"],
            partition_by_day("obs_date"),
        )
        self._first_open = (col("clock") - expr(f"INTERVAL {grace}")).cast("date")
        self._max_jump_days = max_jump_days

    def add(self, readings: DataFrame, batch_id: int) -> OutcomeCounts:
        """Process a micro-batch, reading only its sites' watermarks and the days that it updates or closes."""
        watermarks = checkpoint(
            self.clocks.look_up(readings.select("site_id").distinct(), batch_id)[1]
        )
        joined_df = readings.join(
            prepare_lookup_table(watermarks.select("site_id", "clock")),
            "site_id",
            "left",
        )
        outcome = reading_outcome(
            when(self._is_closed(col("observed_at").cast("date")), LATE).otherwise(
                ACCEPTED
            )
        )
        counts = {name: count or 0 for name, count in tally(joined_df, outcome).items()}
        self.late_rows.write(
            joined_df.filter(outcome == LATE).select(readings.columns), batch_id
        )

        keep_latest = partial(last_of_day, arrival="update_id")
        updated_days = self._open.merge(
            joined_df.filter(outcome == ACCEPTED), batch_id, keep_latest, by=DAY_KEY
        )
        new_watermarks = checkpoint(
            _merge_open_dates(watermarks, updated_days).withColumn(
                "clock", self._trusted_time()
            )
        )
        dates = new_watermarks.select("site_id", "clock", inline("open_dates"))
        _, finalized_df = self._open.look_up(
            dates.filter(self._is_closed(col("obs_date"))), batch_id + 1, by=DAY_KEY
        )
        self.closed.write(finalized_df.select(DAY_COLUMNS), batch_id)
        open_dates = F.filter(
            "open_dates", lambda day: ~self._is_closed(day["obs_date"])
        )
        self.clocks.upsert(
            new_watermarks.withColumn("open_dates", open_dates), batch_id
        )
        return counts

    def reconciled(self) -> DataFrame:
        """Return the last reading per series and day across on-time and late rows, with the day's ``status``.

        A day is ``closed`` if it was emitted with that reading, ``revised`` if a late row superseded its
        ``emitted_reading``, and ``missed`` if it has only late rows. The remaining days are ``open``, or ``held_back``
        while they are ahead of the site's watermark. This method does not depend on the stream's settings.
        """
        dates = self.clocks.read().select("site_id", "clock", inline("open_dates"))
        pending_status = when(
            col("obs_date") <= col("clock").cast("date"), OPEN
        ).otherwise(HELD_BACK)
        reading_struct = struct(*TIME_ORDER, "reading")
        key_columns = [*SERIES_KEY, "obs_date"]
        on_time_df = self._open.read().select(
            *key_columns, reading_struct.alias("punctual")
        )
        late_df = self.late_rows.read().select(
            *SERIES_KEY, observed_date(), reading_struct.alias("late")
        )
        grouped = on_time_df.unionByName(late_df, allowMissingColumns=True).groupBy(
            key_columns
        )
        daily_df = checkpoint(
            grouped.agg(
                F.max("punctual").alias("punctual"), F.max("late").alias("late")
            )
        )

        open_dates = LookupTable.for_rows(
            daily_df, dates.select(*DAY_KEY, pending_status.alias("waiting")), *DAY_KEY
        )
        latest = greatest("punctual", "late")
        final_status = (
            when(isnull("punctual"), MISSED)
            .when(latest > col("punctual"), REVISED)
            .otherwise(CLOSED)
        )
        return open_dates.attach_to(daily_df).select(
            *key_columns,
            *(latest[name].alias(name) for name in ("reading", "observed_at")),
            coalesce("waiting", final_status).alias("status"),
            when(isnull("waiting"), col("punctual.reading")).alias("emitted_reading"),
        )

    def _is_closed(self, date: Column) -> Column:
        return (date < self._first_open).eqNullSafe(True)

    def _trusted_time(self) -> Column:
        """Compute a site's new watermark by scanning its open dates in order.

        The initial watermark is set by a date that is followed by another within ``max_jump_days``.
        """
        dates = col("open_dates")
        quorum_dates = F.filter(
            dates, lambda day: 2 * day["series"] > array_max(dates["series"])
        )["obs_date"]

        def is_within_max_jump(earlier: Column, later: Column) -> Column:
            return datediff(later, earlier) <= self._max_jump_days

        def advance_watermark(watermark: Column, index: Column) -> Column:
            date = dates[index]["obs_date"]
            next_date = get(dates, index + 1)["obs_date"]
            is_in_range = when(
                watermark.isNull(), is_within_max_jump(date, next_date)
            ).otherwise(is_within_max_jump(watermark.cast("date"), date))
            is_confirmed = array_contains(quorum_dates, date) & (
                date < array_max(quorum_dates)
            )
            return when(
                is_in_range | is_confirmed, greatest(watermark, dates[index]["latest"])
            ).otherwise(watermark)

        return aggregate(
            sequence(lit(0), size(dates) - 1), col("clock"), advance_watermark
        )


def _merge_open_dates(watermarks: DataFrame, series_days: DataFrame) -> DataFrame:
    """Merge a batch's dates into each site's open dates, leaving the watermark unchanged."""
    agg_exprs = F.count("*").alias("series"), F.max("observed_at").alias("latest")
    return (
        watermarks.select("site_id", "clock", inline("open_dates"))
        .unionByName(
            series_days.groupBy(DAY_KEY).agg(*agg_exprs), allowMissingColumns=True
        )
        .repartition("site_id")
        .groupBy(DAY_KEY)
        .agg(*(F.max(name).alias(name) for name in ("clock", "series", "latest")))
        .groupBy("site_id")
        .agg(
            F.max("clock").alias("clock"),
            sort_array(collect_list(struct("obs_date", "series", "latest"))).alias(
                "open_dates"
            ),
        )
    )
