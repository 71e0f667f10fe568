"""Run the jobs and queries of the chart analytics library."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartlens.operators.comparison import AGREES
from chartlens.operators.selections import FILTERED, GLOBAL, Selections, make_selection
from chartlens.operators.tracks import build_genre_dimension
from chartlens.operators.validation import find_kpi_violations, validate_kpis
from chartlens.plans.audit import audit_marts
from chartlens.plans.etl import EtlPaths, ExportValidationError, run_etl
from chartlens.plans.live_panels import refresh_live_panels
from chartlens.plans.panels import refresh_panels
from chartlens.plans.reader import PanelFilter, ReaderSession, query_panels
from chartlens.queries.catalog import get_all_queries
from chartlens.runtime.scratch import materialize
from chartlens.runtime.session import build_session
from chartlens.settings import DEFAULTS, GenreRule, Settings
from chartlens.sources import inputs, schemas
from chartlens.sources.marts import WRITERS, read_kpis
from chartlens.sources.publishing import OutputFolder
from chartlens.streaming import charts, feeds
from chartlens.streaming.runner import (
    UNLIMITED_RETENTION_DAYS,
    LIVE_REFRESH,
    await_all,
    read_file_stream,
)
from chartlens.vocabulary import DEFAULT_KEYWORDS, DEFAULT_RULES

log = logging.getLogger("chartlens")

OK, CHECKS_FAILED, BAD_INPUT = 0, 1, 2
Arguments = argparse.Namespace


def _load_genre_rules(spark: SparkSession, args: Arguments) -> Sequence[GenreRule]:
    return inputs.read_rules(spark, args.rules) if args.rules else DEFAULT_RULES


def _load_keyword_rules(spark: SparkSession, args: Arguments) -> Sequence[GenreRule]:
    return (
        inputs.read_keywords(spark, args.keywords)
        if args.keywords
        else DEFAULT_KEYWORDS
    )


def _load_market_names(spark: SparkSession, args: Arguments) -> dict[str, str | None]:
    market_codes = (
        inputs.read_market_codes(spark, args.market_codes) if args.market_codes else {}
    )
    return market_codes.get("display_name", {})


def _build_selections(args: Arguments) -> Selections:
    selections = {}
    for markets in args.selection or []:
        if unknown := sorted(set(markets) - set(args.settings.market_codes)):
            raise ValueError(f"The settings have no market {', '.join(unknown)}")
        selections |= make_selection(markets)
    return selections


def _read_landing_stream(
    spark: SparkSession, args: Arguments, schema: StructType
) -> DataFrame:
    return read_file_stream(
        spark, args.landing, schema, remembered_days=args.remember_days
    )


def _show_output_tables(spark: SparkSession, output_dir: str) -> int:
    for name, path in sorted(OutputFolder(spark, output_dir).locations().items()):
        print(f"{name}\t{path}")
    return OK


def _run_etl(spark: SparkSession, args: Arguments) -> int:
    """Build, validate and export the four marts."""
    paths = EtlPaths(
        **{field.name: getattr(args, field.name) for field in fields(EtlPaths)}
    )
    try:
        run_etl(spark, paths, _load_genre_rules(spark, args), args.settings)
    except ExportValidationError as error:
        log.error("%s", error)
        error.findings.show(truncate=False)
        return CHECKS_FAILED
    return _show_output_tables(spark, paths.output)


def _run_panels(spark: SparkSession, args: Arguments) -> int:
    """Write the data of every historical panel from exported marts."""
    market_names = _load_market_names(spark, args)
    refresh_panels(
        spark,
        args.marts,
        args.output,
        market_names,
        args.settings,
        _build_selections(args),
    )
    return _show_output_tables(spark, args.output)


def _show_panels(panels: Mapping[str, DataFrame], num_rows: int) -> None:
    for name, panel_df in panels.items():
        print(name)
        panel_df.show(num_rows, truncate=40)


def _run_report(spark: SparkSession, args: Arguments) -> int:
    """Print the historical panels for one choice of markets, year and scope."""
    filters = (args.markets, args.year, args.scope)
    market_names = _load_market_names(spark, args)
    _show_panels(
        query_panels(spark, args.marts, *filters, market_names, args.settings),
        args.rows,
    )
    return OK


def _handle_request(session: ReaderSession, request: str, num_rows: int) -> None:
    if request == "reload":
        session.reload()
        return
    _show_panels(
        session.answer(PanelFilter.from_text(*request.split(maxsplit=2))), num_rows
    )
    if session.has_newer_export():
        log.info("There is a newer export; enter reload to take it up")


def _run_session(spark: SparkSession, args: Arguments) -> int:
    """Load the marts once, then answer lines of input such as DE+BR 2020 GLOBAL, or reload."""
    exit_code = OK
    with ReaderSession(
        spark, args.marts, _load_market_names(spark, args), args.settings
    ) as session:
        for request in filter(None, map(str.strip, sys.stdin)):
            try:
                _handle_request(session, request, args.rows)
            except (FileNotFoundError, ValueError) as error:
                log.error("%s: %s", request, error)
                exit_code = BAD_INPUT
    return exit_code


def _run_audit(spark: SparkSession, args: Arguments) -> int:
    """Check that the summary marts follow from the enriched table."""
    path_overrides = {"charts_enriched": args.enriched} if args.enriched else {}
    audit = audit_marts(spark, args.marts, args.settings, **path_overrides)
    for (mart, finding), row_count in audit.counts.items():
        print(f"{mart}\t{finding}\t{row_count}")
    if audit.belong_together:
        return OK
    audit.findings.filter(audit.findings["finding"] != AGREES).show(
        args.rows, truncate=False
    )
    return CHECKS_FAILED


def _run_live_panels(spark: SparkSession, args: Arguments) -> int:
    """Write the live panels for all landed responses, against a stored KPI table."""
    responses_df = spark.read.schema(schemas.FEED_RESPONSES).parquet(args.landing)
    keywords = _load_keyword_rules(spark, args)
    selections = _build_selections(args)
    refresh_live_panels(
        args.marts, responses_df, keywords, args.output, args.settings, selections
    )
    return _show_output_tables(spark, args.output)


def _run_validate(spark: SparkSession, args: Arguments) -> int:
    """Check the KPI table of an export."""
    kpis_df = read_kpis(spark, args.marts)
    base_year = args.settings.first_year
    validate_kpis(kpis_df, base_year).show(truncate=False)
    violations_df = find_kpi_violations(kpis_df, base_year)
    if violations_df.isEmpty():
        return OK
    violations_df.show(truncate=False)
    return CHECKS_FAILED


def _watch_feeds(spark: SparkSession, args: Arguments) -> int:
    """Keep deviations, leaderboard, listener history and outages current as responses land."""
    responses_df = _read_landing_stream(spark, args, schemas.FEED_RESPONSES)
    kpis_df = read_kpis(spark, args.marts)
    keywords = _load_keyword_rules(spark, args)
    settings = args.settings
    output_dir = args.output
    refresh = args.refresh
    await_all(
        feeds.deviation_monitor(
            responses_df,
            kpis_df,
            keywords,
            f"{output_dir}/deviation",
            settings,
            refresh,
        ),
        feeds.leaderboard_monitor(
            responses_df, f"{output_dir}/leaderboard", settings, refresh
        ),
        feeds.listener_history(responses_df, f"{output_dir}/listeners", refresh),
        feeds.outage_monitor(responses_df, f"{output_dir}/outages", refresh),
    )
    return OK


def _watch_panels(spark: SparkSession, args: Arguments) -> int:
    """Keep the live panels of every market selection current as responses land."""
    responses_df = _read_landing_stream(spark, args, schemas.FEED_RESPONSES)
    keywords = _load_keyword_rules(spark, args)
    selections = _build_selections(args)
    await_all(
        feeds.selection_monitor(
            responses_df,
            args.marts,
            keywords,
            args.output,
            selections,
            args.settings,
            args.refresh,
        )
    )
    return OK


def _watch_charts(spark: SparkSession, args: Arguments) -> int:
    """Keep daily totals and genre shares current as chart lines land."""
    entries_df = _read_landing_stream(spark, args, schemas.CHART_ENTRIES)
    tracks_df = inputs.read_track_database(spark, args.track_database)
    genres_df = materialize(
        build_genre_dimension(tracks_df, _load_genre_rules(spark, args)), "genres"
    )
    await_all(
        charts.chart_monitor(
            entries_df, genres_df, args.output, args.settings, args.refresh
        ),
        charts.quarantine_lines(entries_df, args.output, args.refresh),
    )
    return OK


def _run_query(spark: SparkSession, args: Arguments) -> int:
    """Run one query over a folder of input tables."""
    query = get_all_queries()[args.name]
    if args.output and "output_dir" not in inspect.signature(query).parameters:
        raise ValueError(f"{args.name} writes nothing; use --save to keep its result")
    result_df = (
        query(spark, args.data, args.output) if args.output else query(spark, args.data)
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=40)
    return OK


def _list_stale_outputs(spark: SparkSession, args: Arguments) -> int:
    """List the data in an output folder that is no longer current."""
    for path in OutputFolder(spark, args.folder).leftovers():
        print(path)
    return OK


def _load_settings(path: str) -> Settings:
    try:
        return Settings.from_dict(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_market_list(text: str) -> list[str]:
    return text.split("+")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chartlens", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Describe all queries.").set_defaults(run=None)

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        return subparser

    etl = add_command("etl", _run_etl, "charts", "output")
    etl.add_argument("--track-features", metavar="PATH")
    etl.add_argument(
        "--work", metavar="PATH", help="keep stages here, so a stopped job can resume"
    )
    etl.add_argument("--format", dest="output_format", choices=WRITERS, default="csv")
    panels = add_command("panels", _run_panels, "marts", "output")
    report = add_command("report", _run_report, "marts")
    report.add_argument(
        "--markets", type=_parse_market_list, required=True, metavar="DE+BR"
    )
    report.add_argument("--year", type=int, help="all years if not given")
    report.add_argument("--scope", choices=(FILTERED, GLOBAL), default=FILTERED)
    session = add_command("session", _run_session, "marts")
    validate = add_command("validate", _run_validate, "marts")
    audit = add_command("audit", _run_audit, "marts")
    audit.add_argument(
        "--enriched", metavar="PATH", help="if it does not lie with the other marts"
    )
    live_panels = add_command(
        "live-panels", _run_live_panels, "landing", "marts", "output"
    )
    watch_panels = add_command(
        "watch-panels", _watch_panels, "landing", "marts", "output"
    )
    watch_feeds = add_command("watch-feeds", _watch_feeds, "landing", "marts", "output")
    watch_charts = add_command("watch-charts", _watch_charts, "landing", "output")
    query = add_command("query", _run_query, "data")
    query.add_argument("name", choices=get_all_queries(), metavar="NAME")
    query.add_argument(
        "--output", metavar="PATH", help="keep the tables or models that it writes"
    )
    query.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    add_command("leftovers", _list_stale_outputs, "folder")

    for command in (query, report, session, audit):
        command.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
    for command in (panels, report, session):
        command.add_argument(
            "--market-codes", metavar="PATH", help="table with display names"
        )
    for command in (panels, live_panels, watch_panels):
        command.add_argument(
            "--selection",
            type=_parse_market_list,
            action="append",
            metavar="DE+BR",
            help="can be repeated; every subset of the markets if not given",
        )
    for command in (live_panels, watch_panels, watch_feeds):
        command.add_argument(
            "--keywords", metavar="PATH", help="table of genre keywords"
        )
    streaming_commands = (watch_panels, watch_feeds, watch_charts)
    for command in (
        etl,
        panels,
        report,
        session,
        validate,
        audit,
        live_panels,
        *streaming_commands,
    ):
        command.add_argument(
            "--settings", type=_load_settings, default=DEFAULTS, metavar="JSON_FILE"
        )
    for command in (etl, watch_charts):
        command.add_argument("--track-database", metavar="PATH")
        command.add_argument(
            "--rules", metavar="PATH", help="table or JSON file of genre rules"
        )
    for command in streaming_commands:
        command.add_argument(
            "--once",
            dest="refresh",
            action="store_const",
            default=LIVE_REFRESH,
            help="work off what has landed, then end",
        )
        command.add_argument(
            "--remember-days",
            type=int,
            default=UNLIMITED_RETENTION_DAYS,
            help="forget, and ignore, files that are this much older than the newest",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for name, query in get_all_queries().items():
            print(f"{name:28}{inspect.getdoc(query)}")
        return OK

    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return args.run(spark or build_session(args.master), args)
    except (FileNotFoundError, ValueError) as error:
        log.error("%s", error)
        return BAD_INPUT
