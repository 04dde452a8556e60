"""Jobs that merge raw files with stored tables and build reports solely from the merged output.

The merged tables keep the stored schemas, so they are drop-in replacements for the stored
tables, including as input to a later run. Reloading the same files is idempotent.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherwork.jobs.output import Output
from weatherwork.operators.extremes import get_last_row_per_key
from weatherwork.plans import daily, labor, merges
from weatherwork.sources.labor_files import STATE_HEADER, parse_areas, parse_release
from weatherwork.sources.layout import skip_headers
from weatherwork.sources.lines import LINE_POSITION, read_lines
from weatherwork.sources.tables import read_as
from weatherwork.sources.weather_files import parse_daily_weather, site_from_file_name

SITE_DAY_KEYS = ["site", "year", "doy"]


def extend_site_records(
    spark: SparkSession,
    files: str,
    stored: str,
    output: str,
    rain_min: float = daily.RAINY_INCHES,
) -> DataFrame:
    """Merge daily files with the stored table and report rainy days and warming trends per site.

    Incoming rows replace all stored rows for the same site and day.
    """
    stored_df = read_as(spark, stored, "daily_temps")
    parsed = parse_daily_weather(read_lines(spark, files))
    out = Output(spark, output)
    out.publish(
        delivered_days=parsed.accepted.withColumn("site", site_from_file_name()).select(
            stored_df.columns
        ),
        rejected=parsed.rejected,
    )
    incoming_df = out.read("delivered_days")
    unchanged_df = stored_df.join(
        incoming_df.select(SITE_DAY_KEYS).distinct(), SITE_DAY_KEYS, "anti"
    )
    out.publish(daily_temps=incoming_df.unionByName(unchanged_df))

    stats_df = daily.rain_and_trend_stats(
        daily.filter_complete_days(out.read("daily_temps")), rain_min
    )
    report_df = stats_df.join(incoming_df.groupBy("site").count(), "site", "left")
    n_delivered = F.zeroifnull("count").alias("n_delivered")
    out.publish(
        sites=report_df.select("site", "n_days", n_delivered, *stats_df.columns[2:])
    )
    out.report_rejected()
    return out.read("sites")


def area_panel(
    spark: SparkSession,
    area_files: str,
    state_files: str,
    county_files: str,
    stored_figures: str,
    stored_areas: str,
    output: str,
    suffixes: str = ",".join(labor.PANEL_MEASURES.values()),
) -> DataFrame:
    """Merge labour files with the stored tables and pivot the measures by area and year.

    `suffixes` lists the comma-separated series ID suffixes for unemployment rate, unemployed,
    employed and labour force, in that order. The last input line for each key replaces all
    stored rows with that key and is assigned the latest stored `received_at`.
    """
    figures_df = labor.trim_ids(read_as(spark, stored_figures, "labor_data"))
    areas_df = read_as(spark, stored_areas, "labor_areas")
    lines_df = read_lines(spark, state_files, "state").union(
        read_lines(spark, county_files, "county")
    )
    parsed_figures = parse_release(lines_df)
    parsed_areas = parse_areas(read_lines(spark, area_files, "area"))
    max_received_at = figures_df.agg(F.max("received_at")).first()[0] or datetime.min
    figure_updates_df = merges.deduplicate_released_figures(parsed_figures.accepted)
    figure_updates_df = figure_updates_df.withColumn(
        "received_at", F.lit(max_received_at.isoformat()).cast("timestamp_ntz")
    )
    area_updates_df = get_last_row_per_key(
        parsed_areas.accepted, ["code"], LINE_POSITION
    ).select(areas_df.columns)

    out = Output(spark, output)
    out.publish(
        labor_data=figure_updates_df.unionByName(
            figures_df.join(figure_updates_df, merges.FIGURE_KEY, "anti")
        ),
        labor_areas=area_updates_df.unionByName(
            areas_df.join(area_updates_df, "code", "anti")
        ),
        rejected=skip_headers(parsed_figures.rejected, STATE_HEADER).union(
            parsed_areas.rejected
        ),
    )
    measures = dict(zip(labor.PANEL_MEASURES, suffixes.split(","), strict=True))
    out.publish(
        panel=labor.area_panel(
            out.read("labor_data"), out.read("labor_areas"), measures
        )
    )
    out.report_rejected()
    return out.read("panel")
