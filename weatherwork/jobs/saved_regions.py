"""Jobs that fit a station clustering model once and apply it to later deliveries."""

from pyspark.sql import DataFrame, SparkSession

from weatherwork.jobs.output import Output
from weatherwork.operators import kmeans
from weatherwork.plans import regions
from weatherwork.sources.lines import read_lines
from weatherwork.sources.tables import read_as
from weatherwork.sources.weather_files import parse_stations


def fit_regions(
    spark: SparkSession,
    stored: str,
    output: str,
    k: int = regions.REGIONS,
    seed: int = kmeans.DEFAULT_SEED,
) -> DataFrame:
    """Fit k-means on the stored stations, save the centroids and return the labelled stations."""
    stations_df = regions.get_station_positions(read_as(spark, stored, "stations"))
    out = Output(spark, output)
    out.publish(centres=regions.fit_centres(stations_df, k, seed))
    return kmeans.label(stations_df, out.read("centres"))


def assign_regions(
    spark: SparkSession, delivery: str, model: str, output: str
) -> DataFrame:
    """Label a station file using the centroids that `fit_regions` saved at the path `model`."""
    parsed = parse_stations(read_lines(spark, delivery), require_elevation=False)
    labelled_df = kmeans.label(
        regions.get_station_positions(parsed.records),
        Output(spark, model).read("centres"),
    )
    out = Output(spark, output)
    out.publish(labelled_stations=labelled_df, rejected=parsed.rejected)
    out.report_rejected()
    return out.read("labelled_stations")
