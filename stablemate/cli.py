"""The jobs as commands, for a scheduler or an operator. The exit status is 1 if something needs attention."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stablemate.jobs import (
    ingest,
    lookups,
    narratives,
    publish,
    session_records,
    upkeep,
    warehouse,
)
from stablemate.jobs.refresh import Refresh
from stablemate.operators import tyres
from stablemate.operators.reports.selection import Selection
from stablemate.plans.models import MARTS
from stablemate.queries.catalog import all_queries
from stablemate.session import build_session
from stablemate.sources.lake import Lake
from stablemate.sources.tables import read_files, stream_files
from stablemate.streaming import live_tables, raw_tables
from stablemate.writers import load_writer

# Maps each stream name to its source table and the function that starts its streaming query.
STREAMS = {
    "responses": ("api_responses", raw_tables.follow_responses),
    "race-scores": ("raw_results", live_tables.follow_race_scores),
    "lap-pace": ("raw_laps", live_tables.follow_lap_pace),
    "session-pace": ("raw_session_records", live_tables.follow_session_pace),
}

ARGUMENTS = {
    "lake": {"help": "folder of the tables that jobs write"},
    "landing": {"help": "folder of landed files"},
    "serving": {"help": "folder that pages read from"},
    "csv": {"help": "file with the header status,category"},
    "query": {"choices": all_queries(), "metavar": "query"},
    "data": {"help": "a lake, or a folder of <table>.parquet"},
    "stream": {"choices": STREAMS},
    "dataset": {
        "choices": (*publish.DATASETS, publish.ROUND_PICKER),
        "metavar": "dataset",
    },
    "season": {"type": int},
    "first_round": {"type": int},
    "last_round": {
        "type": int,
        "nargs": "?",
        "help": "inclusive; the first one if left out",
    },
    "--seed": {
        "help": "folder of <table>.parquet, read for source tables that the lake does not hold yet"
    },
    "--format": {
        "choices": ("parquet", "orc", "json"),
        "default": "parquet",
        "help": "of the landed files",
    },
    "--today": {
        "type": date.fromisoformat,
        "help": "yyyy-mm-dd; the current UTC date if left out",
    },
    "--writer": {
        "type": load_writer,
        "help": "text writer as package.module:attribute; no recaps if left out",
    },
    "--pause": {
        "type": float,
        "default": narratives.PACED.pause,
        "help": "least seconds between two writer calls",
    },
    "--writer-tasks": {
        "type": int,
        "help": "most calls to the writer at a time, with --pause 0",
    },
    "--wave-size": {
        "type": int,
        "default": narratives.PACED.wave_size,
        "help": "calls between two saves of answers",
    },
    "--force": {
        "action": "store_true",
        "help": "write recaps even where the cached one still holds",
    },
    "--with-reports": {
        "action": "store_true",
        "help": "also publish report datasets that are not served yet",
    },
    "--model": {
        "choices": warehouse.MODELS,
        "metavar": "NAME",
        "help": "build only this model",
    },
    "--interval": {
        "help": "keep running, with a batch every so often, such as '1 minute'"
    },
    "--files-per-batch": {"type": int},
    "--series": {"type": int},
    "--season": {"type": int},
    "--team": {"help": "a constructor id"},
    "--pairing": {"nargs": 2, "metavar": "CODE"},
    "--round": {"type": int},
    "--rows": {"type": int, "default": 40, "help": "rows of the report to print"},
    "--report": {"help": "new folder to write the whole report to, as Parquet"},
}


class CommandResult(NamedTuple):
    report: DataFrame | None = None
    ok: bool = True


Command = Callable[[SparkSession, argparse.Namespace], CommandResult]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("stablemate").setLevel(logging.INFO)

    result = options.command(build_session(), options)
    if result.report is not None:
        result.report.show(options.rows, truncate=False)
        if options.report:
            result.report.write.parquet(options.report)
    return 0 if result.ok else 1


def _refresh(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Load each series' current race, rebuild, check, write recaps and publish."""
    report_df = _create_refresh_job(spark, options).scheduled(
        _read_responses(spark, options)
    )
    return CommandResult(
        report_df, report_df.filter("outcome != 'published'").isEmpty()
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Load a range of races up to the first failure, then rebuild, check, write recaps and publish."""
    report_df = _create_refresh_job(spark, options).backfill(
        _read_responses(spark, options), *_get_round_range(options)
    )
    return CommandResult(report_df, report_df.filter("NOT published").isEmpty())


def _ingest(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Load one race or a range of races into the raw tables, and list those that failed."""
    report_df = ingest.ingest_season(
        _open_lake(spark, options),
        _read_responses(spark, options),
        *_get_round_range(options),
    )
    failed_df = ingest.failed_rounds(report_df)
    return CommandResult(failed_df, failed_df.isEmpty())


def _merge(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Merge every landed delivery into the raw tables."""
    return CommandResult(
        ingest.merge_deliveries(
            _open_lake(spark, options), _read_responses(spark, options)
        )
    )


def _follow(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Keep tables current from a landing folder."""
    table, start_query = STREAMS[options.stream]
    stream_df = stream_files(
        spark, table, options.landing, options.format, options.files_per_batch
    )
    start_query(
        stream_df, _open_lake(spark, options), options.interval
    ).awaitTermination()
    return CommandResult()


def _load_statuses(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Load the lookup of finishing statuses."""
    return CommandResult(
        lookups.load_status_mapping(_open_lake(spark, options), options.csv)
    )


def _load_sessions(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Load the second timing source's records of race sessions."""
    lake = _open_lake(spark, options)
    records_df = read_files(
        spark, "raw_session_records", options.landing, options.format
    )
    return CommandResult(
        session_records.load_session_records(
            lake, records_df, lake.read("raw_sessions")
        )
    )


def _build(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Rebuild all models and run the checks, or rebuild one model."""
    if options.model:
        return CommandResult(
            warehouse.build_model(_open_lake(spark, options), options.model)
        )
    result = warehouse.build_warehouse(_open_lake(spark, options))
    return CommandResult(result.summary, result.passed)


def _build_stale(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Rebuild only the seasons that loads have changed."""
    warehouse.rebuild_stale_seasons(_open_lake(spark, options))
    return CommandResult()


def _build_stints(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Rebuild the stint pace mart, and compare teammates' tyre wear."""
    return CommandResult(
        tyres.compare_tyre_management(
            session_records.build_stint_pace(_open_lake(spark, options))
        )
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Move replaced loads and unusable rows out of the raw tables."""
    report_df = upkeep.compact_raw_tables(_open_lake(spark, options))
    return CommandResult(report_df.groupBy("feed", "destination", "reason").count())


def _list_unused_folders(
    spark: SparkSession, options: argparse.Namespace
) -> CommandResult:
    """Print the folders of a lake or serving folder that earlier runs left and that can be deleted."""
    for folder in Lake(spark, options.lake, read_only=True).unused_folders():
        print(folder)
    return CommandResult()


def _record_rejects(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Record the values and entries that staging rejects, and count them."""
    return CommandResult(upkeep.record_rejects(_open_lake(spark, options)))


def _write_recaps(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Write the season recaps that are missing or out of date, and list those that failed."""
    run = narratives.generate_narratives(
        _open_lake(spark, options),
        options.writer,
        _get_run_date(options).year,
        options.season,
        options.force,
        _get_pacing(options),
    )
    return (
        CommandResult(run.outcomes.filter("status = 'error'"), not run.counts["error"])
        if run
        else CommandResult()
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Write all marts and report datasets to the serving folder."""
    models = warehouse.load_stored_models(_open_lake(spark, options))
    return CommandResult(publish.publish_reports(models, Lake(spark, options.serving)))


def _show(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Print one selection of a served dataset."""
    pairing = tuple(options.pairing) if options.pairing else None
    selection = Selection(
        options.series, options.season, options.team, pairing, options.round
    )
    return CommandResult(
        publish.read_selection(
            Lake(spark, options.serving, read_only=True), options.dataset, selection
        )
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> CommandResult:
    """Run a ready-made query; this command's help lists them."""
    query = all_queries()[options.query]
    date_kwargs = {
        "today": _get_run_date(options),
        "current_year": _get_run_date(options).year,
    }
    query_params = inspect.signature(query).parameters
    return CommandResult(
        query(
            spark,
            options.data,
            **{
                name: value
                for name, value in date_kwargs.items()
                if name in query_params
            },
        )
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stablemate", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, arguments: str, **parser_kwargs: object
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, **parser_kwargs
        )
        subparser.set_defaults(command=command)
        for argument in (*arguments.split(), "--rows", "--report"):
            subparser.add_argument(argument, **ARGUMENTS[argument])

    writer_options = "--writer --pause --writer-tasks --wave-size"
    refresh_options = f"--seed --format --today {writer_options} --with-reports"
    add_command("refresh", _refresh, f"lake landing serving {refresh_options}")
    add_command(
        "backfill",
        _backfill,
        f"lake landing serving season first_round last_round {refresh_options}",
    )
    add_command(
        "ingest", _ingest, "lake landing season first_round last_round --seed --format"
    )
    add_command("merge", _merge, "lake landing --seed --format")
    add_command(
        "follow",
        _follow,
        "stream lake landing --seed --format --interval --files-per-batch",
    )
    add_command("load-statuses", _load_statuses, "lake csv --seed")
    add_command("load-sessions", _load_sessions, "lake landing --seed --format")
    add_command("build", _build, "lake --seed --model")
    add_command("build-stale", _build_stale, "lake --seed")
    add_command("build-stints", _build_stints, "lake --seed")
    add_command("compact", _compact, "lake --seed")
    add_command("unused", _list_unused_folders, "lake")
    add_command("rejects", _record_rejects, "lake --seed")
    add_command(
        "recaps",
        _write_recaps,
        f"lake --seed {writer_options} --season --force --today",
    )
    add_command("publish", _publish, "lake serving --seed")
    add_command(
        "show", _show, "serving dataset --series --season --team --pairing --round"
    )
    query_help = "\n".join(
        f"{name:26}{query.__doc__.splitlines()[0]}"
        for name, query in all_queries().items()
    )
    add_command(
        "query",
        _query,
        "query data --today",
        epilog=query_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    return parser


def _open_lake(spark: SparkSession, options: argparse.Namespace) -> Lake:
    return Lake.open(spark, options.lake, options.seed)


def _create_refresh_job(spark: SparkSession, options: argparse.Namespace) -> Refresh:
    datasets = publish.DATASETS if options.with_reports else MARTS
    serving = Lake(spark, options.serving)
    return Refresh(
        _open_lake(spark, options),
        serving,
        _get_run_date(options),
        options.writer,
        _get_pacing(options),
        datasets,
    )


def _get_pacing(options: argparse.Namespace) -> narratives.Pacing:
    return narratives.Pacing(options.pause, options.writer_tasks, options.wave_size)


def _read_responses(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return read_files(spark, "api_responses", options.landing, options.format)


def _get_round_range(options: argparse.Namespace) -> tuple[int, int, int]:
    last_round = (
        options.first_round if options.last_round is None else options.last_round
    )
    return options.season, options.first_round, last_round


def _get_run_date(options: argparse.Namespace) -> date:
    return options.today or datetime.now(UTC).date()
