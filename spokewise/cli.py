"""Run the jobs from a shell or a scheduler."""

from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.catalogue import QUERIES
from spokewise.domains import DEFAULT_STATIONS, SEASON_STARTS
from spokewise.plans import loads
from spokewise.plans.charts import run_charts
from spokewise.plans.reissues import VersionedTripsTable
from spokewise.plans.report import (
    files_table,
    run_period_report,
    run_report,
    with_code_labels,
)
from spokewise.plans.requests import run_requested_reports
from spokewise.plans.summary import ReportSettings
from spokewise.plans.totals import MonthlyTotals
from spokewise.session import build_session
from spokewise.sources.archive import read_archive
from spokewise.sources.feed import read_feed_stream
from spokewise.sources.folder import InputFiles, read_lines_stream
from spokewise.sources.tables import read_table
from spokewise.storage.scratch import temporary_scratch
from spokewise.storage.table import FORMAT_OPTIONS, StoredTable, superseded_folders
from spokewise.streaming import delays, onward, records, sessions, stations, usage

STREAMING_JOBS = {
    "usage_totals": usage.usage_totals,
    "sliding_duration": usage.sliding_duration,
    "hourly_departures": stations.hourly_departures,
    "upsert_trips": records.upsert_trips,
    "station_balance": records.station_balance,
    "rider_sessions": sessions.rider_sessions,
    "onward_trips": onward.onward_trips,
    "late_messages": delays.late_messages,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        with temporary_scratch():
            result = args.run(args)
            if result is not None and args.rows:
                result.show(args.rows, truncate=100)
    except ValueError as error:
        parser.error(str(error))
    except (OSError, AnalysisException, SparkRuntimeException) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def station_list(text: str) -> list[int]:
    """Parse a list such as `64-91,120` into station ids."""
    ids: list[int] = []
    for item in text.split(","):
        first, dash, last = item.partition("-")
        id_range = range(int(first), int(last if dash else first) + 1)
        if not id_range:
            raise ValueError(f"The range {item} runs backwards")
        ids += id_range
    return ids


def month_list(text: str) -> list[date]:
    """Parse a list such as `2019-03,2019-07..2020-06` into month start dates."""
    months: list[date] = []
    for item in text.split(","):
        bounds = [datetime.strptime(bound, "%Y-%m") for bound in item.split("..", 1)]
        month_indices = [12 * bound.year + bound.month - 1 for bound in bounds]
        month_range = range(month_indices[0], month_indices[-1] + 1)
        if not month_range:
            raise ValueError(f"The range {item} runs backwards")
        months += [date(index // 12, index % 12 + 1, 1) for index in month_range]
    return months


def _report(args: Namespace) -> DataFrame:
    """write the usage report on folders of JSON-lines files"""
    settings = _build_report_settings(args)
    spark = build_session()
    report = run_report(
        spark, args.folders, args.output, settings, args.strict, args.format
    )
    files = files_table(spark, args.output, args.format).read()
    for file in files.sort("folder", "file_path").toLocalIterator():
        prefix = f"{file.folder}/" if len(args.folders) > 1 else ""
        print(f"Taken in: {prefix}{file.file_path}")
    return with_code_labels(report).sort("analysis", "code")


def _report_period(args: Namespace) -> DataFrame:
    """write the usage report on some months of a loaded trip table"""
    settings = _build_report_settings(args)
    trips = StoredTable.open(build_session(), f"{args.loaded}/trips")
    report = run_period_report(trips, args.months, args.output, settings, args.format)
    return with_code_labels(report).sort("analysis", "code")


def _charts(args: Namespace) -> DataFrame:
    """write the series behind the report's charts"""
    settings = _build_report_settings(args)
    spark = build_session()
    series = run_charts(
        spark, args.folders, args.output, settings, args.strict, args.format
    )
    return series.sort("chart", "code")


def _requests(args: Namespace) -> DataFrame:
    """write a report on the archive for each row of the request table"""
    spark = build_session()
    trips = read_archive(spark, args.data_dir)
    district_stations = read_table(spark, args.data_dir, "district_stations")
    requests = read_table(spark, args.data_dir, "report_requests")
    reports = run_requested_reports(
        trips, district_stations, requests, args.output, args.format
    )
    return reports.sort("request_id", "analysis", "code")


def _load(args: Namespace) -> DataFrame:
    """load a whole folder into a trip table partitioned by month"""
    return loads.load_folder(build_session(), args.folders, args.output, args.strict)


def _load_new(args: Namespace) -> DataFrame:
    """append the files that have not been loaded yet to a trip table"""
    return loads.load_new_files(
        build_session(), args.folder, args.output, args.files_per_batch
    )


def _load_sound(args: Namespace) -> DataFrame:
    """load only the files that have no invalid line"""
    lines = InputFiles.of(build_session(), args.folder).placed_lines()
    return loads.load_valid_files(lines, args.output).sort("loaded", "file_path")


def _reissue(args: Namespace) -> DataFrame:
    """replace the trips of each file in a trip table by the folder's issue of it"""
    spark = build_session()
    table = VersionedTripsTable(spark, args.output)
    lines = InputFiles.of(spark, args.folder).lines()
    if args.issued_at is None:
        table.load_originals(lines)
    else:
        issued_at = F.lit(args.issued_at.isoformat()).cast("timestamp_ntz")
        table.apply(lines.withColumn("issued_at", issued_at))
    return table.read()


def _quarantine(args: Namespace) -> DataFrame:
    """write the invalid lines of a folder to a table, with place and reason"""
    lines = InputFiles.of(build_session(), args.folder).placed_lines()
    return loads.quarantine_lines(lines, args.output)


def _totals(args: Namespace) -> DataFrame:
    """merge a delivery of files into stored monthly totals"""
    spark = build_session()
    totals = MonthlyTotals(spark, args.output)
    totals.merge_files(InputFiles.of(spark, args.folder))
    return totals.read()


def _stream(args: Namespace) -> DataFrame:
    """bring a streaming job up to date, or keep it running"""
    if args.job == "district_daily" and args.data_dir is None:
        raise ValueError("district_daily needs --data-dir for the district lists")
    if args.job != "top_stations" and args.stations != DEFAULT_STATIONS:
        raise ValueError("Only top_stations can be narrowed to --stations")
    spark = build_session()
    source_args = spark, args.folder, args.files_per_batch
    if args.job == "top_stations":
        job = stations.top_stations(
            read_lines_stream(*source_args, args.output),
            args.output,
            _get_origin_stations(args),
        )
    elif args.job == "district_daily":
        district_stations = read_table(spark, args.data_dir, "district_stations")
        job = stations.district_daily(
            read_feed_stream(*source_args), args.output, district_stations
        )
    else:
        job = STREAMING_JOBS[args.job](read_feed_stream(*source_args), args.output)
    return job.catch_up() if args.every is None else job.keep_up(args.every)


def _query(args: Namespace) -> DataFrame:
    """run a ready-made query over the tables of a data folder"""
    spark = build_session()
    result = QUERIES[args.name](spark, args.data_dir)
    if args.save is None:
        return result
    result.write.parquet(args.save)
    return spark.read.parquet(args.save)


def _queries(_args: Namespace) -> None:
    """list the ready-made queries"""
    for name, query in QUERIES.items():
        print(f"{name:32}{query.__doc__}")


def _show(args: Namespace) -> DataFrame:
    """print the current rows of a stored table"""
    return StoredTable.open(build_session(), args.table).read()


def _superseded(args: Namespace) -> None:
    """list the folders of a stored table that a retention job may remove"""
    for folder in superseded_folders(build_session(), args.table):
        print(folder)


def _get_origin_stations(args: Namespace) -> Sequence[int] | None:
    return None if args.whole_city else args.stations


def _build_report_settings(args: Namespace) -> ReportSettings:
    origins = _get_origin_stations(args)
    return ReportSettings(
        origins, args.season, args.monthly, args.assumed_year, args.min_stations
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="spokewise", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=100, help="how many rows of a result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *parents: ArgumentParser) -> None:
        subparsers.add_parser(name, help=handler.__doc__, parents=parents).set_defaults(
            run=handler
        )

    folder = _build_parent_parser("folder", help="the input folder")
    folders = _build_parent_parser(
        "folders", nargs="+", metavar="folder", help="one or more input folders"
    )
    loaded = _build_parent_parser(
        "loaded", help="the output folder of the command `load`"
    )
    months = _build_parent_parser(
        "months", type=month_list, help="such as 2019-03,2019-07..2020-06"
    )
    data_dir = _build_parent_parser(
        "data_dir", help="the folder that holds the input tables"
    )
    output = _build_parent_parser("output", help="the folder for the job's tables")
    table = _build_parent_parser("table", help="such as OUTPUT/report")
    strict = _build_parent_parser(
        "--strict", action="store_true", help="fail on an invalid line"
    )
    files_per_batch = _build_parent_parser(
        "--files-per-batch", type=int, help="work off a backlog in steps"
    )
    file_format = _build_parent_parser(
        "--format", choices=FORMAT_OPTIONS, default="parquet"
    )
    issued_at = _build_parent_parser(
        "--issued-at", type=datetime.fromisoformat, help="none for originals"
    )
    job = _build_parent_parser(
        "job", choices=["top_stations", "district_daily", *STREAMING_JOBS]
    )
    interval = _build_parent_parser(
        "--every", metavar="INTERVAL", help="keep running, such as '5 minutes'"
    )
    district_dir = _build_parent_parser(
        "--data-dir", help="for district_daily: where the district lists are"
    )
    query = _build_parent_parser(
        "name", choices=QUERIES, metavar="name", help="see the command `queries`"
    )
    save = _build_parent_parser(
        "--save", metavar="PATH", help="write the result to a new Parquet table"
    )
    report_options = [
        _build_area_parser(),
        _build_parent_parser(
            "--season", choices=SEASON_STARTS, help="keep only this season"
        ),
        _build_parent_parser(
            "--monthly", action=BooleanOptionalAction, help="default: for a full year"
        ),
        _build_parent_parser(
            "--assumed-year", type=int, help="take weekdays from this year"
        ),
        _build_parent_parser(
            "--min-stations", type=int, default=1, help="needed to name a busiest one"
        ),
    ]

    add_command(
        "report", _report, folders, output, *report_options, strict, file_format
    )
    add_command(
        "report-period",
        _report_period,
        loaded,
        months,
        output,
        *report_options,
        file_format,
    )
    add_command(
        "charts", _charts, folders, output, *report_options, strict, file_format
    )
    add_command("requests", _requests, data_dir, output, file_format)
    add_command("load", _load, folders, output, strict)
    add_command("load-new", _load_new, folder, output, files_per_batch)
    add_command("load-sound", _load_sound, folder, output)
    add_command("reissue", _reissue, folder, output, issued_at)
    add_command("quarantine", _quarantine, folder, output)
    add_command("totals", _totals, folder, output)
    add_command(
        "stream",
        _stream,
        job,
        folder,
        output,
        files_per_batch,
        interval,
        district_dir,
        _build_area_parser(),
    )
    add_command("query", _query, query, data_dir, save)
    add_command("queries", _queries)
    add_command("show", _show, table)
    add_command("superseded", _superseded, table)
    return parser


def _build_parent_parser(name: str, **kwargs) -> ArgumentParser:
    """Build a single-argument parent parser that subcommands can share."""
    parser = ArgumentParser(add_help=False)
    parser.add_argument(name, **kwargs)
    return parser


def _build_area_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    area_group = parser.add_mutually_exclusive_group()
    help_text = "the origins to keep from a log folder, such as 64-91,120"
    area_group.add_argument(
        "--stations", type=station_list, default=DEFAULT_STATIONS, help=help_text
    )
    area_group.add_argument(
        "--whole-city", action="store_true", help="keep every origin"
    )
    return parser
