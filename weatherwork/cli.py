"""Command-line interface for batch jobs, streaming jobs and built-in queries."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from itertools import groupby

from pyspark.sql import SparkSession

from weatherwork.catalog import all_queries
from weatherwork.jobs import (
    extensions,
    labor_reports,
    loads,
    saved_regions,
    station_months,
    upserts,
    weather_reports,
)
from weatherwork.jobs.output import PREVIEW_ROWS
from weatherwork.session import build_session
from weatherwork.sources.tables import read_as, run_sql
from weatherwork.sources.versioned import VersionedTable
from weatherwork.streaming.daily_pairs import DailyPairsJob
from weatherwork.streaming.feeds import (
    read_line_stream,
    read_ordered_stream,
    table_feed,
)
from weatherwork.streaming.ingest import ObservationIngestJob
from weatherwork.streaming.rate_board import LatestRatesJob
from weatherwork.streaming.record_highs import RecordHighsJob
from weatherwork.streaming.station_means import StationMeansJob
from weatherwork.streaming.weekly_grid import WeeklyGridJob


def query(spark: SparkSession, name: str, data_dir: str, output: str = "") -> None:
    """Run a built-in query on `data_dir` and preview the result or write it to table `output`."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(
            f"there is no query {name!r}; `weatherwork list` names them all"
        )
    result_df = queries[name].run(spark, data_dir)
    if output:
        VersionedTable(spark, output).replace(result_df)
    else:
        result_df.show(PREVIEW_ROWS)


def sql(
    spark: SparkSession, data_dir: str, statement: str, rows: int = PREVIEW_ROWS
) -> None:
    """Run a Spark SQL statement on the tables in `data_dir` and preview the result."""
    run_sql(spark, data_dir, statement).show(rows)


def show(spark: SparkSession, table: str, rows: int = PREVIEW_ROWS) -> None:
    """Preview a job's output table."""
    VersionedTable(spark, table).read().show(rows)


def compact(spark: SparkSession, table: str) -> None:
    """Compact a table's data directories into one. Run only while no job is writing to it."""
    VersionedTable(spark, table).compact()


def unused(spark: SparkSession, table: str) -> None:
    """List a table's unused data directories. Run only while no job is writing to it."""
    for path in VersionedTable(spark, table).unused_folders():
        print(path)


def stream_observations(
    spark: SparkSession, feed: str, output: str, every: str = ""
) -> None:
    """Ingest observation files into a typed table as they arrive."""
    ObservationIngestJob(spark, output).run(read_line_stream(spark, feed), every)


def stream_pairs(spark: SparkSession, feed: str, output: str, every: str = "") -> None:
    """Join high and low temperature readings by station and date as they arrive."""
    DailyPairsJob(spark, output).run(
        read_ordered_stream(spark, feed, "observations"), every
    )


def stream_records(
    spark: SparkSession, feed: str, output: str, every: str = ""
) -> None:
    """Emit an alert for each record high temperature."""
    RecordHighsJob(spark, output).run(
        read_ordered_stream(spark, feed, "observations"), every
    )


def stream_means(
    spark: SparkSession, feed: str, stations: str, output: str, every: str = ""
) -> None:
    """Incrementally update each station's mean temperature."""
    job = StationMeansJob(spark, output, read_as(spark, stations, "stations"))
    job.run(table_feed(spark, feed, "observations"), every)


def stream_weeks(
    spark: SparkSession, feed: str, stations: str, output: str, every: str = ""
) -> None:
    """Incrementally update weekly weather aggregates per grid cell."""
    job = WeeklyGridJob(spark, output, read_as(spark, stations, "stations"))
    job.run(table_feed(spark, feed, "observations"), every)


def stream_rates(
    spark: SparkSession, feed: str, series: str, output: str, every: str = ""
) -> None:
    """Incrementally update the latest unemployment rate for each series."""
    job = LatestRatesJob(spark, output, read_as(spark, series, "labor_series"))
    job.run(table_feed(spark, feed, "labor_data"), every)


COMMANDS: dict[str, Callable] = {
    "station-temperatures": weather_reports.station_temperatures,
    "station-temperatures-sql": weather_reports.station_temperatures_sql,
    "screen-readings": weather_reports.screen_readings,
    "climate-regions": weather_reports.climate_regions,
    "daily-weather": weather_reports.daily_weather,
    "rain-scatter": weather_reports.rain_scatter,
    "peak-decades": labor_reports.peak_decades,
    "county-rates": labor_reports.county_rates,
    "extend-site-records": extensions.extend_site_records,
    "area-panel": extensions.area_panel,
    "load-observations": loads.load_observations,
    "load-stations": loads.load_stations,
    "load-days": loads.load_days,
    "load-figures": loads.load_figures,
    "load-catalog": loads.load_catalog,
    "load-zip-codes": loads.load_zip_codes,
    "seed-observations": upserts.seed_observations,
    "merge-observations": upserts.merge_observations,
    "seed-stations": upserts.seed_stations,
    "merge-stations": upserts.merge_stations,
    "seed-figures": upserts.seed_figures,
    "merge-figures": upserts.merge_figures,
    "seed-station-months": station_months.seed_station_months,
    "refresh-station-months": station_months.refresh_station_months,
    "fit-regions": saved_regions.fit_regions,
    "assign-regions": saved_regions.assign_regions,
    "stream-observations": stream_observations,
    "stream-pairs": stream_pairs,
    "stream-records": stream_records,
    "stream-means": stream_means,
    "stream-weeks": stream_weeks,
    "stream-rates": stream_rates,
    "query": query,
    "sql": sql,
    "show": show,
    "compact": compact,
    "unused": unused,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    if command == "list":
        _print_queries()
    else:
        spark = SparkSession.getActiveSession() or build_session(
            f"weatherwork {command}"
        )
        COMMANDS[command](spark, **args)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function; parameters with defaults become options."""
    parser = argparse.ArgumentParser(prog="weatherwork", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, function in COMMANDS.items():
        doc = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if default is parameter.empty:
        parser.add_argument(parameter.name)
    elif default is False:
        parser.add_argument(option, action="store_true")
    else:
        help_text = f"default: {default!r}"
        parser.add_argument(option, type=type(default), default=default, help=help_text)


def _print_queries() -> None:
    for topic, queries in groupby(
        all_queries().items(), key=lambda item: item[1].topic
    ):
        print(f"{topic}:")
        for name, entry in queries:
            print(f"  {name:32} {entry.purpose}")
