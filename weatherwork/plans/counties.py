"""County geocoding and analysis of county unemployment rates against weather.

The labour catalogue has no coordinates. A series is matched to every county whose
name and state both occur in its title, so a title containing Red Lake County also
matches Lake County in the same state. `audit_matches` reports these ambiguous
matches, and `revised_rates` resolves them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherwork.functions.geo import CELL_COLS, POSITION_COLS, has_position, grid_cell
from weatherwork.functions.series import is_county_rate
from weatherwork.operators.joins import Lookup, lookup_join
from weatherwork.operators.nearest import nearest_join
from weatherwork.operators.substring_join import substring_join
from weatherwork.plans import labor
from weatherwork.plans.readings import HIGH, is_measure, filter_valid_readings

COUNTY = ["county", "state"]
MONTH = ["year", "month"]

TIE_TOLERANCE_DEGREES = 1e-12
CLIMATE_CELL_DEGREES = 5
MIN_SHARED_MONTHS = 6
# A series whose range is below this is treated as constant, so its correlation is undefined.
MIN_SPAN = 1e-9


def filter_with_latitude(zip_codes: DataFrame) -> DataFrame:
    """Return the ZIP codes with a non-null latitude. The longitude may still be null."""
    return zip_codes.where(F.col("lat").isNotNull())


def centroids(zip_codes: DataFrame) -> DataFrame:
    """Compute each county's centroid as the mean position of its ZIP codes that have a latitude."""
    return (
        filter_with_latitude(zip_codes)
        .groupBy(COUNTY)
        .agg(
            F.count("*").alias("n_zips"),
            F.avg("lat").alias("lat"),
            F.avg("lon").alias("lon"),
        )
    )


def filter_county_rates(df: DataFrame) -> DataFrame:
    """Filter series values or catalogue entries to county unemployment rates."""
    return df.where(is_county_rate(F.col("id")))


def geocode_by_title(df: DataFrame, county_centroids: DataFrame) -> DataFrame:
    """Join each row to the centroid of every county whose name and state occur in its `title`."""
    return substring_join(
        df, "title", county_centroids.select(*POSITION_COLS, "state", "county"), COUNTY
    )


def geocode_series(catalog: DataFrame, zip_codes: DataFrame) -> DataFrame:
    """Geocode county rate series, returning one row per series id and matched county."""
    titles = filter_county_rates(catalog).select("id", "title")
    return geocode_by_title(titles, centroids(zip_codes)).drop("title")


def geocode_rates(
    series_values: DataFrame,
    catalog: DataFrame,
    zip_codes: DataFrame,
    year: int = labor.SNAPSHOT_YEAR,
    period: str = labor.SNAPSHOT_PERIOD,
) -> DataFrame:
    """Return one month's county rates with the coordinates of each matched county."""
    snapshot = labor.rate_snapshot(filter_county_rates(series_values), year, period)
    return lookup_join(snapshot, geocode_series(catalog, zip_codes), ["id"])


def rate_history(
    series_values: DataFrame, catalog: DataFrame, zip_codes: DataFrame
) -> DataFrame:
    """Average each county series' monthly rates by year and add each matched county's coordinates."""
    yearly_rates = (
        labor.filter_monthly_with_year(filter_county_rates(series_values))
        .groupBy("id", "year")
        .agg(F.count("*").alias("n_values"), F.avg("value").alias("avg_rate"))
    )
    geocoded = yearly_rates.join(geocode_series(catalog, zip_codes), "id")
    return geocoded.select(
        "id", "year", *COUNTY, *POSITION_COLS, "n_values", "avg_rate"
    )


def select_best_matches(catalog: DataFrame, zip_codes: DataFrame) -> DataFrame:
    """Return each geocoded series' match count `n` and `best` match, the county with the longest name."""
    by_specificity = F.struct(
        (-F.length("county")).alias("brevity"), *COUNTY, *POSITION_COLS
    )
    return (
        geocode_series(catalog, zip_codes)
        .groupBy("id")
        .agg(F.count("*").alias("n"), F.min(by_specificity).alias("best"))
    )


def revised_rates(
    series_values: DataFrame,
    catalog: DataFrame,
    zip_codes: DataFrame,
    year: int = labor.SNAPSHOT_YEAR,
    period: str = labor.SNAPSHOT_PERIOD,
) -> DataFrame:
    """Like `geocode_rates`, but return one row per series, using its revised rate and best match."""
    period_rates = filter_county_rates(series_values).where(
        (F.col("year") == year) & (F.col("period") == period)
    )
    geocoded = labor.current_rates(period_rates).join(
        select_best_matches(catalog, zip_codes), "id"
    )
    return geocoded.select("id", F.col("rate").alias("value"), "best.*").drop("brevity")


def audit_matches(catalog: DataFrame, zip_codes: DataFrame) -> DataFrame:
    """Report each county rate series' match count, status and best match (longest county name)."""
    n_matches = F.coalesce("n", F.lit(0))
    status = (
        F.when(n_matches == 0, "unmatched")
        .when(n_matches == 1, "single")
        .otherwise("ambiguous")
    )
    return (
        filter_county_rates(catalog)
        .join(select_best_matches(catalog, zip_codes), "id", "left")
        .select(
            "id",
            n_matches.alias("n_matches"),
            status.alias("status"),
            F.col("best.county").alias("best_county"),
            F.col("best.state").alias("best_state"),
        )
    )


def nearest_stations(
    zip_codes: DataFrame, stations: DataFrame, observations: DataFrame
) -> DataFrame:
    """Find each county's nearest station that reports highs, with its mean high in raw units."""
    counties = centroids(zip_codes).select(*COUNTY, *POSITION_COLS).dropna()
    candidates = (
        observations.where(is_measure(HIGH) & F.col("value").isNotNull())
        .groupBy("sid")
        .agg(F.avg("value").alias("mean_tmax"))
        .join(stations.where(has_position()), "sid")
        .select(*POSITION_COLS, F.struct("sid", "mean_tmax").alias("station"))
    )
    nearest = nearest_join(
        counties, COUNTY, candidates, "station", TIE_TOLERANCE_DEGREES
    )
    return nearest.select(*COUNTY, "station.sid", "distance", "station.mean_tmax")


def correlate_rate_with_temperature(
    series_values: DataFrame,
    catalog: DataFrame,
    zip_codes: DataFrame,
    observations: DataFrame,
    stations: DataFrame,
) -> DataFrame:
    """Compute the Pearson correlation between each county's monthly rate and its grid cell's mean high."""
    highs = _monthly_cell_highs(observations, stations)
    highs = Lookup.measure(highs, CELL_COLS + MONTH, years=F.collect_set("year"))
    # The rate history is much longer than the weather history, so read only the overlapping years.
    recent_values = series_values.where(F.col("year").isin(highs.metrics["years"]))
    rates = _monthly_county_rates(recent_values, geocode_series(catalog, zip_codes))

    has_variance = F.least(_span("rate"), _span("high")) >= MIN_SPAN
    stddev_product = F.stddev_pop("rate") * F.stddev_pop("high")
    return (
        highs.join_to(rates, CELL_COLS + MONTH, costly=True)
        .groupBy(COUNTY)
        .agg(
            F.count("*").alias("n_months"),
            F.avg("rate").alias("mean_rate"),
            F.avg("high").alias("mean_high"),
            F.when(
                has_variance, F.try_divide(F.covar_pop("rate", "high"), stddev_product)
            ).alias("correlation"),
        )
        .where(F.col("n_months") >= MIN_SHARED_MONTHS)
    )


def _monthly_cell_highs(observations: DataFrame, stations: DataFrame) -> DataFrame:
    cells = stations.where(has_position()).select(
        "sid", *grid_cell(CLIMATE_CELL_DEGREES)
    )
    highs = filter_valid_readings(observations, HIGH).withColumns(
        {"year": F.year("date"), "month": F.month("date")}
    )
    return _monthly_mean(highs, cells, "sid", "high")


def _monthly_county_rates(
    series_values: DataFrame, geocoded_series: DataFrame
) -> DataFrame:
    cells = geocoded_series.where(has_position()).select(
        "id", *COUNTY, *grid_cell(CLIMATE_CELL_DEGREES)
    )
    return _monthly_mean(
        labor.filter_monthly_with_year(filter_county_rates(series_values)),
        cells,
        "id",
        "rate",
    )


def _monthly_mean(
    df: DataFrame, groups: DataFrame, join_key: str, output_col: str
) -> DataFrame:
    """Compute each group's monthly mean, pre-aggregating by `join_key` and month before the join."""
    return (
        df.groupBy(join_key, *MONTH)
        .agg(F.sum("value").alias("total"), F.count("*").alias("n"))
        .join(groups, join_key)
        .groupBy(*groups.drop(join_key).columns, *MONTH)
        .agg((F.sum("total") / F.sum("n")).alias(output_col))
    )


def _span(column: str) -> Column:
    return F.max(column) - F.min(column)
