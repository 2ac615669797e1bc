"""Streaming jobs over contract reports in event-time order: status changes, stalls, sessions and weekly activity."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    unix_date,
    when,
)

from outlay.operators.joins import skew_safe_lookup
from outlay.operators.ordered import previous_row, scan_in_order
from outlay.operators.ranking import first_per_group
from outlay.operators.shaping import union_by_name
from outlay.plans.cleaning import valid_reports
from outlay.registry import query
from outlay.schemas import COMPLETED, REPORT_ORDER_COLUMNS, TERMINATED, UNKNOWN_LABEL
from outlay.sources.workspace import checkpoint
from outlay.streaming.copies import first_arrivals
from outlay.streaming.job import StreamJob

STALL_THRESHOLD = datetime.timedelta(days=60)
SESSION_GAP = datetime.timedelta(days=30)
VERY_LATE_THRESHOLD = datetime.timedelta(days=14)
PERIOD_DAYS = 7
ACTIVITY_MEASURES = ("report_count", "contract_count", "completed_count", "late_count")


def _get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the latest version of each run unless retracted. Within a version, a reinsert overrides a retraction."""
    latest = first_per_group(runs, ["update_id"], [desc("version"), "withdrawn"])
    return latest.filter(~col("withdrawn"))


def _is_reopened() -> Column:
    return col("reported_at") >= col("since")


def _find_run_starts(reports: DataFrame) -> DataFrame:
    """Return the first report of each status run per contract, with the previous run's start in ``before``."""
    with_previous = scan_in_order(
        reports, ["contract_id"], REPORT_ORDER_COLUMNS, before=previous_row("status")
    )
    starts = with_previous.filter(~col("before.status").eqNullSafe(col("status"))).drop(
        "before"
    )
    return scan_in_order(
        starts,
        ["contract_id"],
        REPORT_ORDER_COLUMNS,
        before=previous_row("status", "reported_at"),
    )


class StatusChanges(StreamJob):
    """Tracks the first report of each status run per contract, and applies corrections when late reports arrive.

    Each contract in a batch is recomputed from its earliest report in that batch. Runs that started earlier are
    unchanged. Only the last of those runs and the reports from that point on are needed, avoiding a full replay.
    """

    _REPORT = (
        "contract_id string, reported_at timestamp_ntz, update_id bigint, status string"
    )
    _RUN = f"{_REPORT}, before struct<status: string, reported_at: timestamp_ntz>"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.reports = self.table(
            "reports", f"{self._REPORT}, reported_on date", searched_by="contract_id"
        )
        runs_schema = f"{self._RUN}, version int, withdrawn boolean"
        self.runs = self.table(
            "runs", runs_schema, _get_latest_runs, searched_by="contract_id"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        reports = valid_reports(stream).filter(col("status") != UNKNOWN_LABEL)
        return reports.select("contract_id", *REPORT_ORDER_COLUMNS, "status")

    def _reports_since(self, affected: DataFrame, version: int) -> DataFrame:
        """Return the deduplicated stored reports of each ``affected`` contract at or after its ``since`` timestamp."""
        # Filter on the date so that the scan can use Parquet statistics to skip data before the batch's earliest date.
        min_date = affected.agg(F.min("since").cast("date")).first()[0]
        candidates = self.reports.rows_near(affected, before=version + 1)
        recent = candidates.filter(col("reported_on") >= min_date).drop("reported_on")
        return (
            skew_safe_lookup(recent, affected, ["contract_id"], "inner")
            .filter(_is_reopened())
            .distinct()
        )

    def store(self, batch: DataFrame, version: int) -> None:
        self.reports.append(
            version, batch.withColumn("reported_on", col("reported_at").cast("date"))
        )
        affected = checkpoint(
            batch.groupBy("contract_id").agg(F.min("reported_at").alias("since"))
        )
        reports = self._reports_since(affected, version)
        runs = _get_latest_runs(
            skew_safe_lookup(
                self.runs.rows_near(affected, version),
                affected,
                ["contract_id"],
                "inner",
            )
        )
        preceding_run = first_per_group(
            runs.filter(~_is_reopened()),
            ["contract_id"],
            [*map(desc, REPORT_ORDER_COLUMNS)],
        )
        recomputed = _find_run_starts(
            reports.unionByName(preceding_run.select(*reports.columns))
        )
        corrections = union_by_name(
            [
                recomputed.withColumn("withdrawn", lit(False)),
                runs.withColumn("withdrawn", lit(True)),
            ]
        )
        self.runs.append(
            version,
            corrections.filter(_is_reopened())
            .drop("since")
            .withColumn("version", lit(version)),
        )

    def result(self) -> DataFrame:
        changes = self.runs.read().filter(col("before").isNotNull())
        return changes.select(
            "update_id",
            "contract_id",
            col("reported_at").alias("changed_at"),
            col("before.status").alias("old_status"),
            col("status").alias("new_status"),
            col("before.reported_at").alias("old_since"),
        )


class StalledContracts(StreamJob):
    """Tracks unfinished contracts with no progress for 60 days, relative to the feed's latest event time.

    Each batch stores one small row per contract it contains. The cutoff is applied at read time, so it advances for
    all contracts with every batch without rewriting the other contracts' rows.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.standings = self.table(
            "standings",
            "contract_id string, status string, best_progress double, best_since timestamp_ntz, "
            "last_reported_at timestamp_ntz, version int",
            lambda df: first_per_group(df, ["contract_id"], [desc("version")]),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            valid_reports(stream)
            .groupBy("contract_id")
            .agg(
                max_by("status", struct(*REPORT_ORDER_COLUMNS)).alias("status"),
                F.max("progress").alias("best_progress"),
                min_by("reported_at", struct(-col("progress"), "reported_at")).alias(
                    "best_since"
                ),
                F.max("reported_at").alias("last_reported_at"),
            )
        )

    def store(self, batch: DataFrame, version: int) -> None:
        self.standings.append(version, batch.withColumn("version", lit(version)))

    def result(self) -> DataFrame:
        contract_states = self.standings.read().drop("version")
        cutoff = contract_states.agg(
            F.max("last_reported_at") - STALL_THRESHOLD
        ).scalar()
        is_unfinished = ~col("status").isin(COMPLETED, TERMINATED) & (
            col("best_progress") < 100
        )
        reason = when(col("last_reported_at") <= cutoff, "silent").otherwise(
            "no_progress"
        )
        return contract_states.filter(
            is_unfinished & (col("best_since") <= cutoff)
        ).withColumn("reason", reason)


def _merge_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy("contract_id", "block").agg(
        F.sum("reports").alias("reports"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )


class ReportingSessions(StreamJob):
    """Sessionizes each contract's reports, starting a new session after a gap of more than 30 days.

    Reports are bucketed into tumbling windows (blocks) as long as the session gap, so all reports in a block belong to
    one session. The job stores only one aggregate per contract and block, and merges them into sessions at read time.
    """

    identity = ("update_id",)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        report_type = (
            "struct<reported_at: timestamp_ntz, update_id: bigint, progress: double>"
        )
        schema = f"contract_id string, block bigint, reports bigint, first {report_type}, last {report_type}"
        self.blocks = self.table("blocks", schema, _merge_blocks)

    def transform(self, stream: DataFrame) -> DataFrame:
        return valid_reports(stream).select(
            "contract_id", *REPORT_ORDER_COLUMNS, "progress"
        )

    def store(self, batch: DataFrame, version: int) -> None:
        block_id = floor(unix_date(col("reported_at").cast("date")) / SESSION_GAP.days)
        report = struct(*REPORT_ORDER_COLUMNS, "progress")
        block_cols = {
            "block": block_id,
            "reports": lit(1),
            "first": report,
            "last": report,
        }
        self.blocks.append(
            version, _merge_blocks(first_arrivals(batch).withColumns(block_cols))
        )

    def result(self) -> DataFrame:
        window = Window.partitionBy("contract_id").orderBy("block")
        exceeds_gap = (
            col("first.reported_at") - lag("last.reported_at").over(window)
            > SESSION_GAP
        )
        first_report = F.min("first")
        last_report = F.max("last")
        return (
            self.blocks.read()
            .withColumn("after_lapse", exceeds_gap)
            .withColumn("spell", count_if("after_lapse").over(window))
            .groupBy("contract_id", "spell")
            .agg(
                first_report["reported_at"].alias("spell_start"),
                last_report["reported_at"].alias("spell_end"),
                F.sum("reports").alias("report_count"),
                first_report["progress"].alias("first_progress"),
                last_report["progress"].alias("last_progress"),
            )
            .drop("spell")
        )


def _aggregate_periods(periods: DataFrame) -> DataFrame:
    return periods.groupBy("region", "period_start").agg(
        *[F.sum(name).alias(name) for name in ACTIVITY_MEASURES]
    )


def _build_facts(
    measure: str,
    id_col: str,
    latest_periods: list[Column],
    span: int,
    condition: Column,
) -> Column:
    """Build an array with one fact per entry in ``latest_periods``, or an empty array unless ``condition`` is true.

    Each fact counts the ``id_col`` value towards ``measure`` in the ``span`` periods up to and including that entry.
    """
    fields = [
        lit(measure).alias("measure"),
        col(id_col).cast("string").alias("subject"),
        lit(span).alias("span"),
    ]
    facts = [
        struct(*fields, period.alias("newest_period")) for period in latest_periods
    ]
    return when(condition, array(*facts)).otherwise(array())


class WeeklyActivity(StreamJob):
    """Counts reports, contracts and completions per region over sliding seven-day windows.

    Structured Streaming does not support distinct counts, so each report is exploded into facts, such as "this
    contract reported in that period". The facts are deduplicated across batches and then counted.
    """

    identity = ("region", "measure", "subject", "span", "newest_period")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        measures_ddl = ", ".join(f"{name} bigint" for name in ACTIVITY_MEASURES)
        self.periods = self.table(
            "periods",
            f"region string, period_start date, {measures_ddl}",
            _aggregate_periods,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        report_date = col("reported_at").cast("date")
        period_starts = [report_date - offset for offset in range(PERIOD_DAYS)]
        is_late = col("published_at") - col("reported_at") > VERY_LATE_THRESHOLD
        facts = concat(
            _build_facts(
                "late_count", "update_id", [report_date], PERIOD_DAYS, is_late
            ),
            _build_facts(
                "report_count", "update_id", [report_date], PERIOD_DAYS, ~is_late
            ),
            _build_facts("contract_count", "contract_id", period_starts, 1, ~is_late),
            _build_facts(
                "completed_count",
                "contract_id",
                period_starts,
                1,
                ~is_late & (col("status") == COMPLETED),
            ),
        )
        return valid_reports(stream).select("region", inline(facts))

    def store(self, batch: DataFrame, version: int) -> None:
        period_starts = sequence(
            col("newest_period") - (col("span") - 1), "newest_period"
        )
        count_cols = [
            (col("measure") == name).cast("bigint").alias(name)
            for name in ACTIVITY_MEASURES
        ]
        increments = first_arrivals(batch).select(
            "region", explode(period_starts).alias("period_start"), *count_cols
        )
        self.periods.append(version, _aggregate_periods(increments))

    def result(self) -> DataFrame:
        return self.periods.read()


@query
def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every contract status change in the feed, with the start time of the previous status."""
    return StatusChanges.backfill(spark, data_dir)


@query
def stream_stalled_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unfinished contracts with no progress or no reports for 60 days."""
    return StalledContracts.backfill(spark, data_dir)


@query
def stream_reporting_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's reporting sessions, which reveal gaps in reporting."""
    return ReportingSessions.backfill(spark, data_dir)


@query
def stream_weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reporting activity per region over sliding seven-day windows, counting very late reports separately."""
    return WeeklyActivity.backfill(spark, data_dir)
