"""Command-line interface. See ``python -m domainsieve --help``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from domainsieve.analytics.rule_trials import count_state_changes, find_state_changes
from domainsieve.analytics.targeting import (
    export_audience,
    target_audience,
    select_target_domains,
)
from domainsieve.config import DEFAULTS, Settings
from domainsieve.jobs.charts import save_charts
from domainsieve.jobs.context import JobContext, QuerySource
from domainsieve.maintenance.erasure import erase_subscribers
from domainsieve.maintenance.grade_history import GradeHistory
from domainsieve.maintenance.hit_counts import CurrentHits
from domainsieve.maintenance.quarantine import ValidatedCampaigns
from domainsieve.plans.backfill import backfill
from domainsieve.plans.comparison import compare_runs
from domainsieve.plans.monthly import JOBS, run_month
from domainsieve.plans.refresh import refresh
from domainsieve.plans.restatement import restate
from domainsieve.queries import available_queries
from domainsieve.session import build_session
from domainsieve.sources.inputs import Inputs, rules_from_csv
from domainsieve.sources.outputs import Outputs
from domainsieve.sources.schemas import RAW_SCHEMAS
from domainsieve.sources.views import run_sql
from domainsieve.streaming.base import StreamJob, read_feed
from domainsieve.streaming.daily_traffic import DailyTrafficStream
from domainsieve.streaming.funnels import FunnelStream
from domainsieve.streaming.segment_visits import VISIT_FEEDS, SegmentVisitStream
from domainsieve.streaming.sessions import SessionStream


def _run_audience_export(job: JobContext) -> None:
    """Export the target audience from the saved visits and grades."""
    domains = select_target_domains(job.outputs.graded.read(job.months))
    audience = target_audience(
        job.outputs.visits.read(job.months), domains, job.inputs["scored_universe"]
    )
    export_audience(audience, f"{job.outputs.folder}/target_audience_csv")


def _merge_grade_history(job: JobContext) -> None:
    """Merge the saved grades into the grade history."""
    GradeHistory(job.inputs.spark, f"{job.outputs.folder}/grade_history").merge(
        job.outputs.graded.read(job.months)
    )


def _hits(job: JobContext) -> None:
    """Merge the hit counts into the table of current counts."""
    hits = job.inputs.for_months(job.months)["domain_hits"]
    CurrentHits(job.inputs.spark, f"{job.outputs.folder}/current_hits").merge(hits)


def _quarantine_invalid_facts(job: JobContext) -> DataFrame:
    """Save the sound campaign facts and quarantine the others."""
    tables = ValidatedCampaigns(job.inputs.spark, job.outputs.folder)
    tables.load(job.inputs.for_months(job.months)["campaign_facts"])
    return tables.summary()


TASKS: dict[str, Callable[[JobContext], object]] = {
    **JOBS,
    "charts": save_charts,
    "backfill": backfill,
    "refresh": refresh,
    "restate": restate,
    "audience": _run_audience_export,
    "history": _merge_grade_history,
    "hits": _hits,
    "quarantine": _quarantine_invalid_facts,
}


def _inputs(spark: SparkSession, args: argparse.Namespace) -> Inputs:
    """Load the tables from the input folder, applying any ``--table`` and ``--rules`` overrides."""
    catalog = Inputs.from_catalog(spark, dict(args.table))
    overrides = {name: catalog[name] for name, _ in args.table}
    if args.rules:
        overrides["segment_rules"] = rules_from_csv(spark, args.rules)
    return Inputs.from_folder(spark, args.input, args.input_format).replacing(
        **overrides
    )


def _build_job_context(
    args: argparse.Namespace, month: str | None = None
) -> JobContext:
    spark = build_session()
    outputs = Outputs(
        spark, args.output, args.format, single_file=not args.parallel_export
    )
    return JobContext(_inputs(spark, args), outputs, month, args.settings)


def _cmd_run(args: argparse.Namespace) -> None:
    job = _build_job_context(args)
    run_month(
        job.inputs.spark,
        args.run_date,
        job.inputs,
        job.outputs,
        job.settings,
        args.calendar_months,
    )


def _cmd_task(args: argparse.Namespace) -> None:
    result = TASKS[args.command](_build_job_context(args, args.month))
    if isinstance(result, DataFrame):
        result.show(truncate=False)


def _build_stream_job(name: str, job: JobContext, landing_dir: str) -> StreamJob:
    def read_stream(table: str) -> DataFrame:
        return read_feed(job.inputs.spark, table, f"{landing_dir}/{table}")

    folder = f"{job.outputs.folder}/streams/{name}"
    match name:
        case "visits":
            return SegmentVisitStream(
                job.inputs.replacing(
                    **{table: read_stream(table) for table in VISIT_FEEDS}
                ),
                folder,
            )
        case "funnels":
            return FunnelStream(
                read_stream("campaign_facts"),
                job.outputs.visits,
                folder,
                job.settings.campaigns,
            )
        case "traffic":
            return DailyTrafficStream(
                read_stream("domain_visits"), folder, bounds=job.settings.traffic
            )
        case _:
            return SessionStream(read_stream("domain_visits"), folder)


def _stream(args: argparse.Namespace) -> None:
    stream = _build_stream_job(args.name, _build_job_context(args), args.landing)
    if args.every:
        stream.start(processingTime=args.every).awaitTermination()
    else:
        stream.catch_up()
        _save_or_show(stream.result(), args.save)


def _save_or_show(result: DataFrame, folder: str | None) -> None:
    if folder:
        result.write.parquet(folder)
    else:
        result.show(truncate=False)


def _build_source(args: argparse.Namespace) -> QuerySource:
    return QuerySource(
        _inputs(build_session(), args), months=args.month, settings=args.settings
    )


def _cmd_query(args: argparse.Namespace) -> None:
    source = _build_source(args)
    saved_outputs = args.output and Outputs(source.raw.spark, args.output, args.format)
    _save_or_show(
        available_queries()[args.name](
            source.raw.spark, replace(source, saved=saved_outputs)
        ),
        args.save,
    )


def _cmd_try_rules(args: argparse.Namespace) -> None:
    source = _build_source(args)
    trial_rules = rules_from_csv(source.raw.spark, args.trial)
    changes = find_state_changes(
        source.inputs, source.earlier_hits(), trial_rules, source.settings
    )
    _save_or_show(changes if args.save else count_state_changes(changes), args.save)


def _cmd_compare(args: argparse.Namespace) -> None:
    runs = {
        folder: Outputs(build_session(), folder, args.format) for folder in args.runs
    }
    _save_or_show(compare_runs(runs, args.month), args.save)


def _cmd_erase(args: argparse.Namespace) -> None:
    spark = build_session()
    output_tables = Outputs(spark, args.output, args.format).tables
    subscriber_tables = {
        name: table
        for name, table in output_tables.items()
        if "id" in table.schema.names
    }
    _save_or_show(
        erase_subscribers(subscriber_tables, spark.read.parquet(args.ids)), args.save
    )


def _cmd_sql(args: argparse.Namespace) -> None:
    job = _build_job_context(args)
    _save_or_show(run_sql(args.statement, job.inputs, job.outputs), args.save)


def _cmd_list(args: argparse.Namespace) -> None:
    for name, query in sorted(available_queries().items()):
        print(f"{name}: {_get_docstring_summary(query)}")


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def month_argument(text: str) -> str:
    return datetime.strptime(text, "%Y%m").strftime("%Y%m")


def table_argument(text: str) -> tuple[str, str]:
    name, _, catalog_name = text.partition("=")
    if name not in RAW_SCHEMAS or not catalog_name:
        raise argparse.ArgumentTypeError(
            f"{text} is not NAME=TABLE with a NAME out of {', '.join(RAW_SCHEMAS)}"
        )
    return name, catalog_name


def settings_file(path: str) -> Settings:
    try:
        return Settings.from_dict(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    input_opts, format_opts, month_opts, result_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    input_opts.add_argument(
        "--input",
        required=True,
        help="folder with the raw tables, each as <name>.<input format>",
    )
    input_opts.add_argument(
        "--input-format",
        default="parquet",
        help="format of the raw tables, such as orc or delta",
    )
    input_opts.add_argument(
        "--table",
        type=table_argument,
        action="append",
        default=[],
        help="NAME=TABLE: a raw table from the catalog",
    )
    input_opts.add_argument(
        "--rules", help="CSV file with the segment rules, in place of their table"
    )
    input_opts.add_argument(
        "--settings",
        type=settings_file,
        default=DEFAULTS,
        help="JSON file with bounds and thresholds",
    )
    format_opts.add_argument(
        "--format", default="parquet", help="format of the monthly jobs' tables"
    )
    month_opts.add_argument(
        "--month",
        type=month_argument,
        action="append",
        help="yyyyMM, repeatable; default: all months",
    )
    result_opts.add_argument(
        "--save", help="new folder for the result; without it the first rows are shown"
    )
    job_opts = argparse.ArgumentParser(
        add_help=False, parents=[input_opts, format_opts]
    )
    job_opts.add_argument(
        "--output", required=True, help="folder for the saved tables and exports"
    )
    job_opts.add_argument(
        "--parallel-export",
        action="store_true",
        help="export a month as many CSV files, not one",
    )

    parser = argparse.ArgumentParser(
        prog="domainsieve", description="Find, back-test and grade web domains."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, action: Callable, summary: str, *parents: argparse.ArgumentParser
    ):
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    run_parser = add_command(
        "run", _cmd_run, "Run all five jobs for one run date.", job_opts
    )
    run_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="yyyy-MM-dd; default: today",
    )
    run_parser.add_argument(
        "--calendar-months",
        action="store_true",
        help="work on last month, not that of 30 days ago",
    )
    for name, task in TASKS.items():
        task_parser = add_command(
            name, _cmd_task, _get_docstring_summary(task), job_opts
        )
        task_parser.add_argument(
            "--month", type=month_argument, help="yyyyMM; default: all months"
        )
    stream_parser = add_command(
        "stream", _stream, "Bring a streamed table up to date.", job_opts, result_opts
    )
    stream_parser.add_argument(
        "name", choices=["visits", "funnels", "traffic", "sessions"]
    )
    stream_parser.add_argument(
        "--landing",
        required=True,
        help="folder in which files arrive, one subfolder per raw table",
    )
    stream_parser.add_argument(
        "--every", help="keep running, with a batch at this interval, such as '1 hour'"
    )
    query_parser = add_command(
        "query",
        _cmd_query,
        "Run one query on the raw or the saved tables.",
        input_opts,
        format_opts,
        month_opts,
        result_opts,
    )
    query_parser.add_argument(
        "name", choices=sorted(available_queries()), metavar="name"
    )
    query_parser.add_argument(
        "--output",
        help="folder of a saved run, whose tables are then read instead of recomputed",
    )
    trial_parser = add_command(
        "try-rules",
        _cmd_try_rules,
        "Show what another rule list would change.",
        input_opts,
        month_opts,
        result_opts,
    )
    trial_parser.add_argument("trial", help="CSV file with the whole edited rule list")
    compare_parser = add_command(
        "compare",
        _cmd_compare,
        "Compare the graded lists of saved runs.",
        format_opts,
        month_opts,
        result_opts,
    )
    compare_parser.add_argument("runs", nargs="+", help="their output folders")
    erase_parser = add_command(
        "erase",
        _cmd_erase,
        "Erase subscribers from the saved visits and matches.",
        format_opts,
        result_opts,
    )
    erase_parser.add_argument(
        "--output", required=True, help="folder of the saved tables"
    )
    erase_parser.add_argument(
        "--ids",
        required=True,
        help="Parquet table with the subscribers' ids in column id",
    )
    sql_parser = add_command(
        "sql",
        _cmd_sql,
        "Run Spark SQL on the raw and the saved tables.",
        job_opts,
        result_opts,
    )
    sql_parser.add_argument("statement")
    add_command("list", _cmd_list, "List the queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("domainsieve").setLevel(logging.INFO)
    args.action(args)
