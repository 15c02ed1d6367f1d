"""End-to-end CLI tests, from loading a config file to writing the stores."""

from __future__ import annotations

import shlex
from pathlib import Path

import pytest

from postflow.cli import main
from postflow.cli.commands import COMMANDS
from postflow.jobs.retention import read_archive
from postflow.plans.catalog import PLANS
from postflow.reports.authors import AUTHOR_SKETCHES_LAYOUT
from postflow.reports.coverage import join_store_texts_by_id
from postflow.schemas import (
    BY_HANDLE_LAYOUT,
    BY_TIME_LAYOUT,
    BY_TIME_WITH_ORIGIN_LAYOUT,
    DOCUMENTS_LAYOUT,
    REJECTED_RECORDS_LAYOUT,
    WIDE_LAYOUT,
)
from postflow.sources.locations import read_records, read_rows
from postflow.streaming import aggregates, views
from tests.compare import assert_rows

EXAMPLE_SETTINGS = Path(__file__).parents[1] / "postflow.example.toml"
READ_LOG_ARGS = "--log {data}/topic_log.parquet"
STREAM_LOG_ARGS = READ_LOG_ARGS + " --checkpoint {out}/checkpoint"
OUTAGE_RANGE_ARGS = "--after 1478716200000 --before 2016-11-16T07:44:15"
QUARANTINE_ARGS = "--quarantine {out}/rejects"
WIDE_STORE_ARGS = "--wide {out}/wide?seed={data}/stored_posts.parquet"
DOCS_STORE_ARGS = "--docs {out}/docs?seed={data}/stored_docs.parquet"

# Maps each command that populates a new table to (CLI options, target layout, plan that gives the expected rows).
BACKFILL_COMMANDS = {
    "recover": (
        f"{STREAM_LOG_ARGS} {OUTAGE_RANGE_ARGS} {QUARANTINE_ARGS}",
        WIDE_LAYOUT,
        "recover_time_range",
    ),
    "migrate": (
        f"--source {{data}}/stored_posts.parquet {QUARANTINE_ARGS}",
        BY_TIME_LAYOUT,
        "migrate_rekey",
    ),
    "migrate --key handle": (
        f"--source {{data}}/stored_posts.parquet {QUARANTINE_ARGS}",
        BY_HANDLE_LAYOUT,
        "migrate_by_handle",
    ),
    "track-authors": (
        f"{STREAM_LOG_ARGS} --until-caught-up",
        aggregates.AUTHORS_LAYOUT,
        "upsert_authors",
    ),
    "count-stages": (
        f"{STREAM_LOG_ARGS} {OUTAGE_RANGE_ARGS} --until-caught-up",
        aggregates.STAGE_COUNTS_LAYOUT,
        "count_batch_stages",
    ),
    "view --kind replies-to-stored": (
        f"{STREAM_LOG_ARGS} --docs {{data}}/stored_docs.parquet --until-caught-up",
        views.StoredPostReplies.layout,
        "stream_replies_to_stored",
    ),
}


@pytest.fixture
def run(spark, configured, odd_dir, tmp_path):
    """Return a CLI runner that replaces {data} with the dataset path and {out} with a temporary directory."""
    configured("spark.sql.session.timeZone", "UTC")
    return lambda line: main(shlex.split(line.format(data=odd_dir, out=tmp_path)))


def test_config_file_drives_ingestion_into_both_stores(
    spark, run, tmp_path, odd_dir, odd
):
    (tmp_path / "settings.toml").write_text(f"""
        log = "{tmp_path}/log"
        topic = "top-level"
        until_caught_up = true

        [ingest]
        source = "{odd_dir}/feed_lines.parquet"
        topic = "own"
        checkpoint = "{tmp_path}/checkpoints/ingest"

        [persist]
        docs = "{tmp_path}/docs"
        wide = "{tmp_path}/overridden"
        quarantine = "{tmp_path}/rejects"
        checkpoint = "{tmp_path}/checkpoints/persist"
        since = 1969-01-01T00:00:00Z
        """)
    run("--config {out}/settings.toml ingest")
    run("--config {out}/settings.toml persist --wide {out}/wide")
    assert_rows(
        read_records(spark, f"{tmp_path}/log").select("topic").distinct(), [("own",)]
    )
    stored = join_store_texts_by_id(
        read_rows(spark, f"{tmp_path}/docs", DOCUMENTS_LAYOUT),
        read_rows(spark, f"{tmp_path}/wide", WIDE_LAYOUT),
    )
    assert_rows(stored, odd.feed_to_stores())


def test_consumer_starting_now_skips_backlog(run, tmp_path):
    run(f"persist {STREAM_LOG_ARGS} --docs {{out}}/docs --since now --until-caught-up")
    assert not (tmp_path / "docs").exists()


def test_consumer_resumes_from_job_run_history(spark, run, tmp_path, odd):
    run(
        f"persist {STREAM_LOG_ARGS} --docs {{out}}/docs --job-runs {{data}}/job_runs.parquet {QUARANTINE_ARGS} --until-caught-up"
    )
    backlog = [(row[1],) for row in odd.persist_resume_after_stop() if row[0] == "docs"]
    assert_rows(
        read_rows(spark, f"{tmp_path}/docs", DOCUMENTS_LAYOUT).select("_id"), backlog
    )


def test_deduplication_is_supported_only_for_live_feed(spark, run, tmp_path, odd):
    line = "ingest --source {data}/feed_lines.parquet --log {out}/log --checkpoint {out}/checkpoint --drop-repeats"
    with pytest.raises(ValueError, match="live feed"):
        run(f"{line} --mode replay")
    run(f"{line} --until-caught-up")
    expected = [row[2:] for row in odd.stream_drop_backfill_repeats()]
    assert_rows(read_records(spark, f"{tmp_path}/log").select("msg_value"), expected)


@pytest.mark.parametrize("command", BACKFILL_COMMANDS)
def test_command_populates_target_table(spark, run, tmp_path, odd, command):
    options, layout, plan_name = BACKFILL_COMMANDS[command]
    run(f"{command} {options} --target {{out}}/target")
    assert_rows(
        read_rows(spark, f"{tmp_path}/target", layout), getattr(odd, plan_name)()
    )


def test_log_consumer_commands_write_expected_output(spark, run, tmp_path, odd):
    run(
        f"tail {STREAM_LOG_ARGS}/tail --target {{out}}/tail --since 2016-11-16T07:44:15Z --until-caught-up"
    )
    run(f"route {STREAM_LOG_ARGS}/route --target {{out}}/route --until-caught-up")
    run(f"compact-log {READ_LOG_ARGS} --target {{out}}/compacted")
    expected = {
        "tail": odd.tail_log_from_start(),
        "route": odd.log,
        "compacted": odd.compact_log(),
    }
    for name, rows in expected.items():
        assert spark.read.parquet(f"{tmp_path}/{name}").count() == len(list(rows))

    run(f"validate {READ_LOG_ARGS} {QUARANTINE_ARGS}")
    assert_rows(
        read_rows(spark, f"{tmp_path}/rejects", REJECTED_RECORDS_LAYOUT),
        odd.quarantine_records(),
    )
    run(f"sketch-authors {READ_LOG_ARGS} --target {{out}}/sketches")
    assert not read_rows(
        spark, f"{tmp_path}/sketches", AUTHOR_SKETCHES_LAYOUT
    ).isEmpty()
    run(
        f"switch-over {STREAM_LOG_ARGS}/switch --source {{data}}/stored_posts.parquet --target {{out}}/switched"
        f" --cut-over 2016-11-19T12:00 {QUARANTINE_ARGS}-of-switch --until-caught-up"
    )
    assert read_rows(
        spark, f"{tmp_path}/switched", BY_TIME_WITH_ORIGIN_LAYOUT
    ).count() == len(odd.migrate_with_catch_up())


def test_maintenance_commands_run_in_sequence(spark, run, tmp_path, capsys):
    log_args = "--log {out}/log?seed={data}/topic_log.parquet"
    for line in (
        f"fill-log --source {{data}}/replay_files.parquet {log_args} {QUARANTINE_ARGS}/files",
        f"repair {WIDE_STORE_ARGS} {QUARANTINE_ARGS}/rows",
        f"recover-downtime --job-runs {{data}}/job_runs.parquet {log_args} {WIDE_STORE_ARGS} {QUARANTINE_ARGS}/records",
        "compact-table --target {out}/wide",
        f"recover-lost {log_args} {WIDE_STORE_ARGS}",
        f"rebuild-wide {DOCS_STORE_ARGS} {WIDE_STORE_ARGS} {QUARANTINE_ARGS}/documents",
        "compact-table --target {out}/wide",
        f"rebuild-docs {DOCS_STORE_ARGS} {WIDE_STORE_ARGS} {QUARANTINE_ARGS}/rows",
        f"refresh-counts {log_args} {WIDE_STORE_ARGS}",
        f"apply-deletes {log_args} {DOCS_STORE_ARGS} {WIDE_STORE_ARGS}",
        "compact-table --target {out}/wide",
        f"export-docs {DOCS_STORE_ARGS} --target {{out}}/export {QUARANTINE_ARGS}/documents",
    ):
        run(line)
    assert f"{tmp_path}/wide/changes/fold=0" in capsys.readouterr().out
    assert not spark.read.text(f"{tmp_path}/export").isEmpty()

    rows_before_archive = read_rows(spark, f"{tmp_path}/wide", WIDE_LAYOUT).collect()
    run(
        f"archive {WIDE_STORE_ARGS} --archive-folder {{out}}/archive --before-day 2016-11-07"
    )
    assert not read_archive(spark, f"{tmp_path}/archive").isEmpty()
    run(
        f"restore {WIDE_STORE_ARGS} --archive-folder {{out}}/archive --first-day 1900-01-01 --last-day 2016-11-06"
    )
    assert_rows(read_rows(spark, f"{tmp_path}/wide", WIDE_LAYOUT), rows_before_archive)


def test_plan_accepts_parameters(spark, run, tmp_path, odd):
    run(
        "run --plan filter_log_by_time --data {data} --target {out}/result --parameters lo_ms=0 hi_ms=2000000000"
    )
    lines_in_1970 = [
        line
        for line in odd.log
        if 0 < (line.ms or 0) < 2_000_000_000 and "timestamp_ms" in line.body
    ]
    assert spark.read.parquet(f"{tmp_path}/result").count() == len(lines_in_1970) > 0


@pytest.mark.parametrize(
    ("plan", "command", "column"),
    [
        ("flag_automated_accounts", f"score-authors {READ_LOG_ARGS}", "score"),
        (
            "suggest_handle_category",
            "suggest-categories --wide {data}/stored_posts.parquet",
            "suggested",
        ),
        (
            "discover_post_topics",
            "assign-topics --wide {data}/stored_posts.parquet",
            "topic",
        ),
    ],
)
def test_model_trained_on_one_dataset_scores_another(
    spark, run, tmp_path, sample_dirs, plan, command, column
):
    run(
        f"run --plan {plan} --data {sample_dirs}/sf0.01 --parameters model_path={{out}}/model"
    )
    run(
        command.format(data=sample_dirs / "sf0.001")
        + " --model {out}/model --target {out}/scored"
    )
    scored = spark.read.parquet(f"{tmp_path}/scored")
    assert scored.dropna(subset=column).count() > scored.count() / 2


def test_every_plan_is_listed(capsys):
    main(["plans"])
    assert [
        line.split("(")[0] for line in capsys.readouterr().out.splitlines()[::2]
    ] == list(PLANS)


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("migrate --source x", "required: --target"),
        (f"recover {STREAM_LOG_ARGS} --after 1 --before 2", "required: --target"),
        (
            f"recover {STREAM_LOG_ARGS} --target x --after soon --before 2",
            "invalid epoch_ms value",
        ),
        (f"persist {STREAM_LOG_ARGS} --interval 0", "invalid seconds value"),
        ("--config {out}/misspelt.toml plans", "key, lgo, persist.wide_table"),
    ],
)
def test_rejects_invalid_arguments(run, tmp_path, capsys, line, complaint):
    (tmp_path / "misspelt.toml").write_text(
        'lgo = "x"\nkey = "hour"\n[persist]\nwide_table = "y"'
    )
    with pytest.raises(SystemExit):
        run(line)
    assert complaint in capsys.readouterr().err


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help_with_example_config(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        main(["--config", str(EXAMPLE_SETTINGS), command, "--help"])
    assert f"usage: postflow {command}" in capsys.readouterr().out
