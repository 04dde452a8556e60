"""Unemployment report jobs that read the publisher's raw files."""

from pyspark.sql import DataFrame, SparkSession

from weatherwork.functions.series import RATE
from weatherwork.jobs.output import Output, preview
from weatherwork.operators.joins import lookup_join
from weatherwork.plans import charts, counties, labor
from weatherwork.sources.labor_files import (
    SERIES_LAYOUT,
    parse_areas,
    parse_county_records,
    parse_series,
    parse_state_records,
    parse_zip_codes,
)
from weatherwork.sources.lines import read_lines_without_headers, read_lines

SHORT_PREVIEW_ROWS = 5


def peak_decades(
    spark: SparkSession,
    areas: str,
    series: str,
    figures: str,
    output: str,
    suffix: str = RATE,
) -> DataFrame:
    """Find the peak decade of each rate series from area, series and state files.

    Set `suffix` to select a different measure, such as 04 for the number of unemployed.
    """
    parsed_areas = parse_areas(read_lines(spark, areas, kind="area"))
    parsed_series = parse_series(read_lines(spark, series, kind="series"))
    parsed_figures = parse_state_records(read_lines(spark, figures, kind="state"))
    preview("areas", parsed_areas.records, SHORT_PREVIEW_ROWS)
    preview("series", parsed_series.records, SHORT_PREVIEW_ROWS)
    preview("figures", parsed_figures.records, SHORT_PREVIEW_ROWS)

    out = Output(spark, output)
    out.publish(
        decade_means=labor.decade_means(parsed_figures.records, suffix),
        rejected=parsed_areas.rejected.union(parsed_series.rejected).union(
            parsed_figures.rejected
        ),
    )
    means_df = out.read("decade_means")
    out.publish(
        peaks=labor.named_peak_decades(
            means_df, parsed_series.records, parsed_areas.records
        )
    )
    out.report_rejected()
    out.preview("decade_means", "peaks", n_rows=SHORT_PREVIEW_ROWS)
    return out.read("peaks")


def county_rates(
    spark: SparkSession,
    figures: str,
    series: str,
    zip_codes: str,
    output: str,
    year: int = labor.SNAPSHOT_YEAR,
    period: str = labor.SNAPSHOT_PERIOD,
    suffix: str = RATE,
) -> DataFrame:
    """Build one month's geocoded county rates from county, series and ZIP code files."""
    county_figures_df = parse_county_records(
        read_lines_without_headers(spark, figures, kind="county")
    ).records
    # Skip header filtering to avoid dropping valid series lines; headers never match in the join.
    parsed_series = SERIES_LAYOUT.parse(read_lines(spark, series, kind="series"))
    snapshot_df = labor.rate_snapshot(county_figures_df, year, period, suffix)
    zip_codes_df = parse_zip_codes(read_lines_without_headers(spark, zip_codes)).records

    out = Output(spark, output)
    out.publish(
        rates=lookup_join(
            snapshot_df, labor.filter_rates(parsed_series.records, suffix), ["id"]
        ),
        locations=counties.centroids(zip_codes_df),
        rejected=parsed_series.rejected,
    )
    geocoded_df = counties.geocode_by_title(out.read("rates"), out.read("locations"))
    out.publish(
        placed_rates=geocoded_df, map_points=charts.unemployment_map(geocoded_df)
    )
    out.report_rejected()
    out.preview("rates", "locations", "placed_rates")
    return out.read("placed_rates")
