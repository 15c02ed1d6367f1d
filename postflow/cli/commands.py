"""CLI commands, one function each. Parameters define the command's options and the docstring is its help text.

Commands only open sources and sinks and delegate to a job, so a scheduler can also call these functions directly.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postflow.cli.options import LANDING_FORMATS, VIEWS, StreamOptions, instant
from postflow.jobs import backfill, export, restore, retention, sketches
from postflow.jobs.migrate import migrate_by_handle, migrate_by_time
from postflow.jobs.repair import refresh_engagement, repair_rows
from postflow.jobs.validate import validate_log
from postflow.models import automation, categories, topics
from postflow.operators.runs import LIVE_MODE, resolve_ingest_mode
from postflow.plans.catalog import PLANS
from postflow.reports.authors import AUTHOR_SKETCHES_LAYOUT
from postflow.schemas import (
    BY_HANDLE_LAYOUT,
    BY_TIME_LAYOUT,
    BY_TIME_WITH_ORIGIN_LAYOUT,
    DOCUMENTS_LAYOUT,
    JOB_RUNS_SCHEMA,
    NESTED_DOCUMENTS_LAYOUT,
    REJECTED_DOCUMENTS_LAYOUT,
    REJECTED_FILES_LAYOUT,
    REJECTED_LINES_LAYOUT,
    REJECTED_RECORDS_LAYOUT,
    REJECTED_ROWS_LAYOUT,
    REPLAY_FILES_SCHEMA,
    WIDE_LAYOUT,
    TableLayout,
)
from postflow.sources.feed import ParquetLandingZone
from postflow.sources.interfaces import DEFAULT_TOPIC, MessageLog, StartPosition, Store
from postflow.sources.locations import (
    open_log,
    open_parquet_table,
    open_store,
    open_table,
    read_records,
    read_rows,
)
from postflow.sources.tables import ParquetTable
from postflow.streaming import aggregates, change_feed, cutover, repeats, routing, views
from postflow.streaming.deliveries import maintain_view
from postflow.streaming.ingest import ingest
from postflow.streaming.persist import Stores, persist, resume_after_stop
from postflow.streaming.recover import recover
from postflow.streaming.runner import DEFAULT_INTERVAL_SECONDS, StreamSettings

COMMANDS: dict[str, Callable[..., None]] = {}

_PARAMETER_TYPES = {
    int: int,
    bool: lambda text: text == "true",
    date: date.fromisoformat,
    datetime: instant,
}


def command(name: str) -> Callable:
    """Register the decorated function as a CLI command."""
    return lambda function: COMMANDS.setdefault(name, function)


@command("ingest")
def run_ingest(
    spark: SparkSession,
    source: str,
    stream: StreamOptions,
    mode: str = LIVE_MODE,
    landed_as: str = "parquet",
    quarantine: str | None = None,
    drop_repeats: bool = False,
) -> None:
    """Ingest the live feed or a historical replay into the message log."""
    landing_zone = LANDING_FORMATS[landed_as](spark, source, stream.batch_bytes)
    log = stream.open_log(spark)
    if not drop_repeats:
        query = ingest(
            landing_zone,
            mode,
            log,
            _open_optional_store(spark, quarantine, REJECTED_FILES_LAYOUT),
            stream.settings,
        )
    elif resolve_ingest_mode(mode) == LIVE_MODE and isinstance(
        landing_zone, ParquetLandingZone
    ):
        query = repeats.ingest_deduplicated(landing_zone, log, stream.settings)
    else:
        raise ValueError(
            "repeats can only be dropped from a live feed that is landed as Parquet"
        )
    query.awaitTermination()


@command("persist")
def run_persist(
    spark: SparkSession,
    stream: StreamOptions,
    docs: str | None = None,
    wide: str | None = None,
    quarantine: str | None = None,
    since: StartPosition = None,
    job_runs: str | None = None,
    nested: bool = False,
) -> None:
    """Stream log records into the document store, the wide table or both.

    Without checkpointed offsets, starts from the earliest record, from --since, or from where the last
    consumer stopped according to the run history in --job-runs.
    """
    if since and job_runs:
        raise ValueError("give either a start time or a run history, not both")
    doc_store = _open_optional_store(
        spark, docs, NESTED_DOCUMENTS_LAYOUT if nested else DOCUMENTS_LAYOUT
    )
    stores = Stores(
        doc_store,
        _open_optional_store(spark, wide, WIDE_LAYOUT),
        _open_optional_store(spark, quarantine, REJECTED_RECORDS_LAYOUT),
    )

    def start_query(log: MessageLog, settings: StreamSettings) -> StreamingQuery:
        if job_runs:
            return resume_after_stop(
                _read_job_runs(spark, job_runs), log, stores, settings
            )
        return persist(
            log.subscribe(settings.first_start(spark, since), settings.checkpoint),
            stores,
            settings,
        )

    stream.consume(spark, start_query)


@command("recover")
def run_recover(
    spark: SparkSession,
    stream: StreamOptions,
    target: str,
    after: int,
    before: int,
    quarantine: str | None = None,
) -> None:
    """Reprocess the entire log and write the posts in a time range to a new or existing wide table.

    Always stops once it has caught up. Each time range needs its own checkpoint.
    """
    table = open_store(spark, target, WIDE_LAYOUT)
    quarantine_store = _open_optional_store(spark, quarantine, REJECTED_RECORDS_LAYOUT)
    recover(
        stream.open_log(spark), table, after, before, quarantine_store, stream.settings
    ).awaitTermination()


@command("migrate")
def run_migrate(
    spark: SparkSession,
    source: str,
    target: str,
    key: str = "time",
    quarantine: str | None = None,
) -> None:
    """Copy the wide table into a table keyed by exact timestamp, or by handle and timestamp."""
    migrate, layout = {
        "time": (migrate_by_time, BY_TIME_LAYOUT),
        "handle": (migrate_by_handle, BY_HANDLE_LAYOUT),
    }[key]
    quarantine_store = _open_optional_store(spark, quarantine, REJECTED_ROWS_LAYOUT)
    migrate(
        read_rows(spark, source, WIDE_LAYOUT),
        open_store(spark, target, layout),
        quarantine_store,
    )


@command("switch-over")
def run_switch_over(
    spark: SparkSession,
    source: str,
    stream: StreamOptions,
    target: str,
    cut_over: datetime,
    quarantine: str | None = None,
) -> None:
    """Migrate the wide table to a table keyed by timestamp, then keep the new table up to date from the log.

    Rejected data is written to the rows and records subdirectories of --quarantine.
    """
    source_df = read_rows(spark, source, WIDE_LAYOUT)
    target_store = open_store(spark, target, BY_TIME_WITH_ORIGIN_LAYOUT)
    row_quarantine = _open_optional_store(
        spark, quarantine and f"{quarantine}/rows", REJECTED_ROWS_LAYOUT
    )
    record_quarantine = _open_optional_store(
        spark, quarantine and f"{quarantine}/records", REJECTED_RECORDS_LAYOUT
    )

    def start_query(log: MessageLog, settings: StreamSettings) -> StreamingQuery:
        return cutover.migrate_and_catch_up(
            source_df,
            log,
            cut_over,
            target_store,
            row_quarantine,
            record_quarantine,
            settings,
        )

    stream.consume(spark, start_query)


@command("tail")
def run_tail(
    spark: SparkSession, stream: StreamOptions, target: str, since: StartPosition
) -> None:
    """Stream log records to a Parquet directory, starting from a given time."""
    stream.consume(
        spark,
        lambda log, settings: routing.tail_log(spark, log, since, target, settings),
    )


@command("route")
def run_route(spark: SparkSession, stream: StreamOptions, target: str) -> None:
    """Route log records to separate Parquet directories for replies, other objects and malformed lines."""
    stream.consume(
        spark,
        lambda log, settings: routing.route_records(log.stream(), target, settings),
    )


@command("view")
def run_view(
    spark: SparkSession,
    kind: str,
    stream: StreamOptions,
    target: str,
    docs: str | None = None,
) -> None:
    """Maintain a materialized view over the log, ignoring redeliveries. The replies-to-stored view requires --docs."""
    if VIEWS[kind] is not views.StoredPostReplies:
        view = VIEWS[kind]()
    elif docs:
        view = views.StoredPostReplies(read_rows(spark, docs, DOCUMENTS_LAYOUT))
    else:
        raise ValueError(f"the view {kind} needs the document store")
    table = open_parquet_table(spark, target, view.layout)
    stream.consume(
        spark, lambda log, settings: maintain_view(log.stream(), view, table, settings)
    )


@command("track-authors")
def run_track_authors(spark: SparkSession, stream: StreamOptions, target: str) -> None:
    """Maintain a table with the latest profile for each author."""
    _run_streaming_aggregate(
        spark,
        stream,
        aggregates.author_profiles,
        open_store(spark, target, aggregates.AUTHORS_LAYOUT),
    )


@command("count-stages")
def run_count_stages(
    spark: SparkSession, stream: StreamOptions, target: str, after: int, before: int
) -> None:
    """Maintain total, in-range and non-reply record counts for each ten-second window of the log."""
    table = open_store(spark, target, aggregates.STAGE_COUNTS_LAYOUT)
    _run_streaming_aggregate(
        spark,
        stream,
        lambda records_df: aggregates.compute_stage_counts(records_df, after, before),
        table,
    )


@command("validate")
def run_validate(
    spark: SparkSession,
    log: str,
    quarantine: str | None = None,
    topic: str = DEFAULT_TOPIC,
) -> None:
    """Validate every log record against the requirements of the document store and the wide table."""
    validate_log(
        read_records(spark, log, topic),
        _open_optional_store(spark, quarantine, REJECTED_RECORDS_LAYOUT),
    )


@command("recover-downtime")
def run_recover_downtime(
    spark: SparkSession,
    job_runs: str,
    log: str,
    wide: str,
    quarantine: str | None = None,
    topic: str = DEFAULT_TOPIC,
) -> None:
    """Backfill posts that were logged during consumer downtime."""
    table = open_store(spark, wide, WIDE_LAYOUT)
    quarantine_store = _open_optional_store(spark, quarantine, REJECTED_RECORDS_LAYOUT)
    backfill.backfill_downtime(
        _read_job_runs(spark, job_runs),
        read_records(spark, log, topic),
        table,
        quarantine_store,
    )


@command("recover-lost")
def run_recover_lost(
    spark: SparkSession, log: str, wide: str, topic: str = DEFAULT_TOPIC
) -> None:
    """Find hours with missing posts in the wide table and backfill them from the log."""
    backfill.backfill_incomplete_hours(
        read_records(spark, log, topic), open_store(spark, wide, WIDE_LAYOUT)
    )


@command("fill-log")
def run_fill_log(
    spark: SparkSession,
    source: str,
    log: str,
    quarantine: str | None = None,
    topic: str = DEFAULT_TOPIC,
) -> None:
    """Backfill the log with missing posts from a Parquet table of replay files."""
    replay_files_df = spark.read.schema(REPLAY_FILES_SCHEMA).parquet(source)
    backfill.backfill_log_from_replay(
        replay_files_df,
        open_log(spark, log, topic),
        _open_optional_store(spark, quarantine, REJECTED_FILES_LAYOUT),
    )


@command("rebuild-docs")
def run_rebuild_docs(
    spark: SparkSession, wide: str, docs: str, quarantine: str | None = None
) -> None:
    """Backfill missing documents in the document store from the wide table."""
    quarantine_store = _open_optional_store(spark, quarantine, REJECTED_ROWS_LAYOUT)
    backfill.rebuild_documents(
        read_rows(spark, wide, WIDE_LAYOUT),
        open_store(spark, docs, DOCUMENTS_LAYOUT),
        quarantine_store,
    )


@command("rebuild-wide")
def run_rebuild_wide(
    spark: SparkSession, docs: str, wide: str, quarantine: str | None = None
) -> None:
    """Backfill missing rows in the wide table from the document store."""
    quarantine_store = _open_optional_store(
        spark, quarantine, REJECTED_DOCUMENTS_LAYOUT
    )
    backfill.rebuild_wide_rows(
        read_rows(spark, docs, DOCUMENTS_LAYOUT),
        open_store(spark, wide, WIDE_LAYOUT),
        quarantine_store,
    )


@command("repair")
def run_repair(spark: SparkSession, wide: str, quarantine: str | None = None) -> None:
    """Recompute the wide table's keys and columns from the raw text, and delete stored replies."""
    repair_rows(
        open_table(spark, wide, WIDE_LAYOUT),
        _open_optional_store(spark, quarantine, REJECTED_ROWS_LAYOUT),
    )


@command("refresh-counts")
def run_refresh_counts(
    spark: SparkSession, log: str, wide: str, topic: str = DEFAULT_TOPIC
) -> None:
    """Update the engagement counts of stored posts where their reposts report higher values."""
    refresh_engagement(
        read_records(spark, log, topic), open_store(spark, wide, WIDE_LAYOUT)
    )


@command("apply-deletes")
def run_apply_deletes(
    spark: SparkSession, log: str, docs: str, wide: str, topic: str = DEFAULT_TOPIC
) -> None:
    """Delete the posts referenced by the log's delete notices from both stores."""
    stores = {
        "docs": open_table(spark, docs, DOCUMENTS_LAYOUT),
        "wide": open_table(spark, wide, WIDE_LAYOUT),
    }
    retention.apply_delete_notices(read_records(spark, log, topic), stores)


@command("archive")
def run_archive(
    spark: SparkSession, wide: str, archive_folder: str, before_day: date
) -> None:
    """Move rows older than the cutoff date from the wide table to a compressed JSON Lines archive."""
    retention.archive_days(
        open_table(spark, wide, WIDE_LAYOUT), before_day, archive_folder
    )


@command("restore")
def run_restore(
    spark: SparkSession,
    archive_folder: str,
    wide: str,
    first_day: date,
    last_day: date,
    quarantine: str | None = None,
) -> None:
    """Restore a date range from the archive into the wide table.

    Rejected data is written to the files and lines subdirectories of --quarantine.
    """
    file_quarantine = _open_optional_store(
        spark, quarantine and f"{quarantine}/files", REJECTED_FILES_LAYOUT
    )
    line_quarantine = _open_optional_store(
        spark, quarantine and f"{quarantine}/lines", REJECTED_LINES_LAYOUT
    )
    archive_files = restore.list_archive_files(spark, archive_folder)
    restore.restore_days(
        archive_files,
        first_day,
        last_day,
        open_store(spark, wide, WIDE_LAYOUT),
        file_quarantine,
        line_quarantine,
    )


@command("apply-changes")
def run_apply_changes(
    spark: SparkSession,
    source: str,
    wide: str,
    checkpoint: str,
    interval: float = DEFAULT_INTERVAL_SECONDS,
    until_caught_up: bool = False,
) -> None:
    """Stream a change feed into a Parquet wide table, incrementally compacting changes into daily partitions."""
    table = open_parquet_table(spark, wide, WIDE_LAYOUT)
    settings = StreamSettings(checkpoint, interval, until_caught_up)
    change_feed.apply_change_feed(
        change_feed.read_change_stream(spark, source), table, settings
    ).awaitTermination()
    table.compact()


@command("export-docs")
def run_export_docs(
    spark: SparkSession, docs: str, target: str, quarantine: str | None = None
) -> None:
    """Export documents as JSON Lines for import into a document database."""
    quarantine_store = _open_optional_store(
        spark, quarantine, REJECTED_DOCUMENTS_LAYOUT
    )
    export.export_documents(
        read_rows(spark, docs, DOCUMENTS_LAYOUT), target, quarantine_store
    )


@command("sketch-authors")
def run_sketch_authors(
    spark: SparkSession, log: str, target: str, topic: str = DEFAULT_TOPIC
) -> None:
    """Update a table of daily author sketches from the log."""
    sketches.update_author_sketches(
        read_records(spark, log, topic),
        open_store(spark, target, AUTHOR_SKETCHES_LAYOUT),
    )


@command("compact-log")
def run_compact_log(
    spark: SparkSession, log: str, target: str, topic: str = DEFAULT_TOPIC
) -> None:
    """Write a compacted copy of the log with only the records that determine the state of the stores."""
    retention.compact_log(read_records(spark, log, topic), target)


@command("compact-table")
def run_compact_table(spark: SparkSession, target: str) -> None:
    """Compact a Parquet table's pending changes into its partitions and print the superseded directories."""
    table = ParquetTable(spark, target)
    table.compact()
    print(*table.superseded_folders(), sep="\n")


@command("score-authors")
def run_score_authors(
    spark: SparkSession, model: str, log: str, target: str, topic: str = DEFAULT_TOPIC
) -> None:
    """Write the bot probability of each author in the log to Parquet, using the flag_automated_accounts model."""
    automation.score_with_saved_model(
        read_records(spark, log, topic), model
    ).write.parquet(target)


@command("suggest-categories")
def run_suggest_categories(
    spark: SparkSession, model: str, wide: str, target: str
) -> None:
    """Write the predicted category of each stored handle to Parquet, using the suggest_handle_category model."""
    categories.suggest_with_saved_model(
        read_rows(spark, wide, WIDE_LAYOUT), model
    ).write.parquet(target)


@command("assign-topics")
def run_assign_topics(spark: SparkSession, model: str, wide: str, target: str) -> None:
    """Write the predicted topic of each stored post to Parquet, using the discover_post_topics model."""
    topics.predict_post_topics(
        read_rows(spark, wide, WIDE_LAYOUT), model
    ).write.parquet(target)


@command("plans")
def list_plans() -> None:
    """List the plans: preconfigured runs of each job and report over a directory of exported tables."""
    for name, plan in PLANS.items():
        parameters = list(inspect.signature(plan).parameters)[2:]
        print(
            f"{name}({', '.join(parameters)})\n    {inspect.getdoc(plan).splitlines()[0]}"
        )


@command("run")
def run_plan(
    spark: SparkSession,
    plan: str,
    data: str,
    target: str | None = None,
    parameters: Sequence[str] = (),
) -> None:
    """Run a plan and write the result to --target as Parquet, or show the first rows if no target is given."""
    if plan not in PLANS:
        raise ValueError(f"there is no plan named {plan}")
    declared_params = inspect.signature(PLANS[plan]).parameters
    plan_kwargs = {}
    for name, _, raw_value in (parameter.partition("=") for parameter in parameters):
        if name not in declared_params:
            raise ValueError(f"{plan} has no parameter {name}")
        plan_kwargs[name] = _PARAMETER_TYPES.get(
            type(declared_params[name].default), str
        )(raw_value)
    result_df = PLANS[plan](spark, data, **plan_kwargs)
    if target:
        result_df.write.parquet(target)
    else:
        result_df.show(truncate=80)


def _run_streaming_aggregate(
    spark: SparkSession, stream: StreamOptions, aggregate: Callable, table: Store
) -> None:
    stream.consume(
        spark,
        lambda log, settings: aggregates.maintain_aggregate(
            aggregate(log.stream()), table, settings
        ),
    )


def _open_optional_store(
    spark: SparkSession, location: str | None, layout: TableLayout
) -> Store | None:
    return None if location is None else open_store(spark, location, layout)


def _read_job_runs(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(JOB_RUNS_SCHEMA).parquet(path)
