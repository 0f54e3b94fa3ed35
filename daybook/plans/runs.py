"""The run context passed to every job that stores or publishes data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.folders import scratch_folder
from daybook.operators.calendars import Calendar
from daybook.periods import ALL_DATES, Period, previous_weekday
from daybook.settings import Settings
from daybook.sinks.exports import export_workbooks
from daybook.sinks.warehouse import TableSpec, Warehouse
from daybook.sources.database import Database
from daybook.sources.tables import TableFolder
from daybook.sources.unlocking import decrypt_workbooks

# Password for the archives in the sample tables. Trial runs use it unless another is provided.
SAMPLE_PASSWORD = "sample-only"


@dataclass(frozen=True)
class Run:
    """A run's named input tables, output warehouse, requested dates, timestamp, credentials and settings.

    A run for explicit dates clears those that have no input, unless `keeps_undelivered_dates` is set.
    A run for an open-ended period always preserves them.
    """

    inputs: Mapping[str, DataFrame]
    warehouse: Warehouse
    dates: Period | date | str | None = None
    now: datetime = field(default_factory=lambda: datetime.now(UTC))
    archive_password: str | None = field(default=None, repr=False)
    workbook_password: str | None = field(default=None, repr=False)
    database: Database | None = None
    settings: Settings = field(default_factory=Settings)
    keeps_undelivered_dates: bool = False

    def __post_init__(self) -> None:
        if self.now.tzinfo is None:
            raise ValueError("The clock needs a time zone.")

    @classmethod
    def trial(
        cls, spark: SparkSession, data_dir: str, archive_password: str | None = None
    ) -> Run:
        """Create a run over all dates that writes to a new, empty warehouse."""
        warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
        return cls(
            TableFolder(spark, data_dir),
            warehouse,
            ALL_DATES,
            archive_password=archive_password,
        )

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    @property
    def today(self) -> date:
        return self.now.astimezone(UTC).date()

    @property
    def yesterday(self) -> date:
        return self.today - timedelta(days=1)

    @property
    def is_scheduled(self) -> bool:
        """Whether the dates are derived from the run timestamp rather than given explicitly, as in a rerun."""
        return not str(self.dates or "").strip()

    @property
    def period(self) -> Period:
        """The business dates to process, defaulting to the previous weekday."""
        return self.period_or(previous_weekday(self.today))

    @property
    def label(self) -> str:
        """The run timestamp formatted as a folder name for per-run output."""
        return f"{self.now.astimezone(UTC):%Y%m%dT%H%M%S.%f}"

    def period_or(self, default: date) -> Period:
        """Return the requested dates, falling back to `default` instead of the previous weekday."""
        return Period.resolve(self.dates, default)

    def unlocked(self, files: DataFrame) -> DataFrame:
        """Decrypt the password-protected workbooks in `files` if the run has a workbook password."""
        return (
            decrypt_workbooks(files, self.workbook_password)
            if self.workbook_password
            else files
        )

    def stamp(self, df: DataFrame) -> DataFrame:
        return df.withColumn("loaded_at", F.lit(self.now))

    def log(self, spec: TableSpec, entries: DataFrame) -> DataFrame:
        """Append entries to a log table with a `loaded_at` timestamp, and return the stored rows."""
        self.warehouse[spec].append(self.stamp(entries))
        return self.warehouse[spec].read().where(F.col("loaded_at") == self.now)

    def dates_loaded(
        self, df: DataFrame, date_column: str = "business_date"
    ) -> DataFrame:
        """Return the dates that this run overwrites.

        A bounded period yields all of its dates, regardless of length. If the period is open-ended or
        `keeps_undelivered_dates` is set, only the dates in `df` are returned.
        """
        if self.period.days() and not self.keeps_undelivered_dates:
            return Calendar(self.period.days()).as_rows(self.spark, date_column)
        return df.select(date_column)

    def scope_in(self, spec: TableSpec, scope: DataFrame) -> DataFrame:
        """Return the `scope` for a write, or an empty one if the table has no data for the run's dates.

        `scope` must lie within the run's dates. Returning an empty scope avoids computing it.
        """
        table = self.warehouse[spec]
        table.finish_interrupted_rewrite()
        return (
            scope
            if any(day in self.period for day in table.stored_dates())
            else scope.limit(0)
        )

    def dates_reported(
        self, df: DataFrame, date_column: str = "business_date"
    ) -> list[date]:
        """Return the dates that need a report, even if empty: a bounded period's weekdays plus the dates in `df`."""
        return sorted({*self.period.weekdays(), *Calendar.of(df, date_column).days})

    def by_date(self, files: DataFrame) -> DataFrame:
        """Rebalance files by business date so that each task writes to few partitions. Files are never split."""
        return (
            files
            if self.period.single_day
            else files.hint("rebalance", "business_date")
        )

    def publish_workbooks(
        self,
        report_name: str,
        df: DataFrame,
        date_column: str,
        sheet: str,
        order: Sequence[str],
        nil_report: bool = False,
    ) -> None:
        """Publish one `<report_name>_<date>.xlsx` workbook per date in `date_column`.

        With `nil_report`, also publish empty workbooks for the period's weekdays that have no rows.
        Each run writes to its own folder, so a rerun with fewer rows is not mixed with stale continuation files.
        """
        with_file_stem = df.withColumn(
            "file_stem", F.concat_ws("_", F.lit(report_name), date_column)
        )
        expected_stems = (
            [f"{report_name}_{weekday}" for weekday in self.period.weekdays()]
            if nil_report
            else []
        )
        export_workbooks(
            with_file_stem,
            self.warehouse.outbox(f"{report_name}/{self.label}"),
            sheet,
            order,
            expected_stems,
            stem_key=date_column,
        )
