"""Temperature, precipitation and trend queries over the stored daily site records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherwork.plans import charts, daily, warming
from weatherwork.queries import sql_parts as sql
from weatherwork.sources.tables import read_table


def highest_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest temperature on record."""
    return _days(spark, data_dir).agg(F.max("tmax").alias("max_tmax"))


HIGHEST_HIGH_SQL = f"SELECT max(tmax) AS max_tmax FROM {sql.COMPLETE_DAYS}"


def hottest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all days tied for the highest temperature on record."""
    return daily.hottest_days(_days(spark, data_dir))


HOTTEST_DAYS_SQL = f"SELECT * FROM {sql.COMPLETE_DAYS} QUALIFY tmax = max(tmax) OVER ()"


def first_hottest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site and day that first reached the highest temperature on record."""
    return daily.first_hottest_day(_days(spark, data_dir))


FIRST_HOTTEST_DAY_SQL = f"""
    SELECT site, year, doy, tmax FROM {sql.COMPLETE_DAYS}
    ORDER BY tmax DESC, year, doy, site LIMIT 1
"""


def rainy_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days with at least one inch of precipitation."""
    return _days(spark, data_dir).where(daily.is_rainy())


RAINY_DAYS_SQL = f"SELECT * FROM {sql.COMPLETE_DAYS} WHERE precip >= 1"


def rainy_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high temperature for each rainy day."""
    return rainy_days(spark, data_dir).select("tmax")


RAINY_HIGHS_SQL = f"SELECT tmax FROM ({RAINY_DAYS_SQL})"


def rainy_high_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum and count of rainy-day highs as mergeable partial aggregates."""
    return rainy_days(spark, data_dir).agg(
        F.sum("tmax").alias("total"), F.count("*").alias("n")
    )


RAINY_HIGH_TOTAL_SQL = (
    f"SELECT sum(tmax) AS total, count(*) AS n FROM ({RAINY_DAYS_SQL})"
)


def rainy_mean_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean high temperature on rainy days."""
    return _overall_weather_stats(spark, data_dir).select("rainy_mean_tmax")


RAINY_MEAN_HIGH_SQL = f"SELECT avg(tmax) AS rainy_mean_tmax FROM ({RAINY_DAYS_SQL})"


def rainy_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of rainy days."""
    return _overall_weather_stats(spark, data_dir).select("rainy_days", "rainy_pct")


RAINY_SHARE_SQL = f"""
    SELECT rainy_days, rainy_pct FROM (SELECT {sql.RAIN_AND_TEMPERATURE_STATS} FROM {sql.COMPLETE_DAYS})
"""


def temperature_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population standard deviation of highs, lows and daily means."""
    return _overall_weather_stats(spark, data_dir).select(
        "std_tmax", "std_tmin", "std_tave"
    )


TEMPERATURE_SPREAD_SQL = f"""
    SELECT std_tmax, std_tmin, std_tave FROM (SELECT {sql.RAIN_AND_TEMPERATURE_STATS} FROM {sql.COMPLETE_DAYS})
"""


def temperature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's high and range (high - low). A negative range indicates swapped values."""
    return daily.temperature_ranges(_days(spark, data_dir))


TEMPERATURE_RANGES_SQL = f"""
    SELECT site, year, doy, tmax AS high, tmax - tmin AS daily_range FROM {sql.COMPLETE_DAYS}
"""


def days_by_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days with known precipitation, sorted from driest to wettest."""
    return daily.sort_by_precipitation(_days(spark, data_dir))


DAYS_BY_PRECIPITATION_SQL = f"""
    SELECT * FROM {sql.COMPLETE_DAYS} WHERE precip >= 0 ORDER BY precip, site, year, doy
"""


def colored_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each day's mean temperature to an RGB color for calendar heat maps."""
    daily_means = _days(spark, data_dir).select("site", "year", "doy", "tave")
    return charts.with_rgb(daily_means, "tave", charts.TEMPERATURE_COLORS)


COLORED_DAYS_SQL = f"""
    SELECT site, year, doy, tave, {sql.rgb_columns("tave", blue=0, green=50, red=100)}
    FROM {sql.COMPLETE_DAYS}
"""


def site_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each site's hottest day, rainy days and temperature standard deviations."""
    return daily.site_summaries(_days(spark, data_dir))


SITE_WEATHER_SUMMARY_SQL = f"""
    SELECT site, count(*) AS n_days, max(tmax) AS max_tmax,
           first(year ORDER BY tmax DESC, year, doy) AS hottest_year,
           first(doy ORDER BY tmax DESC, year, doy) AS hottest_doy, {sql.RAIN_AND_TEMPERATURE_STATS}
    FROM {sql.COMPLETE_DAYS} GROUP BY site
"""


def monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean high and low per calendar month, sorted by month."""
    return daily.monthly_means(_days(spark, data_dir))


MONTHLY_MEANS_SQL = f"""
    SELECT month, count(*) AS n_days, avg(tmax) AS avg_tmax, avg(tmin) AS avg_tmin
    FROM {sql.COMPLETE_DAYS} GROUP BY month ORDER BY month
"""


def monthly_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean highs and lows by calendar month as two chart series."""
    return charts.monthly_series(monthly_means(spark, data_dir))


MONTHLY_TEMPERATURE_SERIES_SQL = f"""
    WITH months AS ({MONTHLY_MEANS_SQL})
    SELECT 'high' AS series, month AS x, avg_tmax AS y, n_days, 'red' AS color FROM months
    UNION ALL
    SELECT 'low', month, avg_tmin, n_days, 'blue' FROM months
"""


def yearly_mean_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean high per year, sorted by year."""
    return daily.yearly_means(_days(spark, data_dir))


YEARLY_MEAN_HIGH_SQL = f"""
    SELECT year, count(*) AS n_days, avg(tmax) AS avg_tmax
    FROM {sql.COMPLETE_DAYS} GROUP BY year ORDER BY year
"""


def high_temperature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count highs in one-degree bins from -20 to 107 degrees Fahrenheit."""
    return daily.high_histogram(_days(spark, data_dir))


HIGH_TEMPERATURE_HISTOGRAM_SQL = f"""
    WITH bins AS (SELECT i::INTEGER AS bin, i - 21e0 AS lo, i - 20e0 AS hi FROM range(1, 128) t(i))
    SELECT bin, lo, hi, count(tmax) AS n
    FROM bins LEFT JOIN {sql.COMPLETE_DAYS}
      ON tmax >= lo AND tmax <= hi AND (tmax < hi OR bin = 127)
    GROUP BY ALL
"""


def site_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the one-degree histogram bins that contain each site's highs."""
    return daily.high_bin_edges(_days(spark, data_dir))


SITE_BIN_EDGES_SQL = f"""
    SELECT DISTINCT site, unnest([floor(tmax), floor(tmax) + 1]) AS edge FROM {sql.COMPLETE_DAYS}
"""


def site_yearly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum precipitation and snow by site and year, with counts of measured and rainy days."""
    return daily.yearly_precipitation(_days(spark, data_dir))


SITE_YEARLY_PRECIPITATION_SQL = f"""
    SELECT site, year, count(*) AS n_days, count(*) FILTER (precip >= 0) AS known_days,
           count(*) FILTER (precip >= 1) AS rainy_days,
           sum(precip) FILTER (precip >= 0) AS precip_total,
           sum(snow) FILTER (snow >= 0) AS snow_total
    FROM {sql.COMPLETE_DAYS} GROUP BY site, year
"""


def site_warming_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear trend of each site's yearly mean high, in degrees per decade."""
    return daily.warming_trends(_days(spark, data_dir))


SITE_WARMING_TREND_SQL = f"""
    SELECT site, count(*) AS n_years, min(year) AS first_year, max(year) AS last_year,
           avg(high) AS mean_high, 10 * regr_slope(high, year) AS trend_per_decade
    FROM (SELECT site, year, avg(tmax) AS high FROM {sql.COMPLETE_DAYS}
          GROUP BY site, year HAVING count(DISTINCT doy) >= 300)
    GROUP BY site HAVING count(*) >= 3
"""


def site_seasonal_amplitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the seasonal curve of highs and its amplitude (Fahrenheit) per site with enough data."""
    return daily.seasonal_amplitudes(_days(spark, data_dir))


SITE_SEASONAL_AMPLITUDE_SQL = f"""
    WITH highs AS (SELECT site, doy, tmax AS value FROM {sql.COMPLETE_DAYS})
    SELECT site, n_values AS n_days, a, b, c, amplitude
    FROM {sql.seasonal_curves("highs", "site", position="doy")} WHERE n_values >= 20
"""


def daily_high_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with a high over three standard deviations from the site's calendar-month mean."""
    return daily.high_anomalies(_days(spark, data_dir))


DAILY_HIGH_ANOMALIES_SQL = f"""
    SELECT site, year, doy, month, tmax, avg(tmax) OVER w AS month_mean,
           stddev_pop(tmax) OVER w AS month_std, (tmax - month_mean) / month_std AS z
    FROM {sql.COMPLETE_DAYS} WINDOW w AS (PARTITION BY site, month)
    QUALIFY min(tmax) OVER w < max(tmax) OVER w AND abs(z) > 3 + 1e-9
"""


def site_dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's runs of consecutive dry days and the maximum temperature in each run."""
    return daily.dry_spells(read_table(spark, data_dir, "daily_temps"))


SITE_DRY_SPELLS_SQL = """
    WITH dry AS (SELECT site, make_date(year, 1, 1) + (doy - 1) AS date, max(tmax) AS tmax
                 FROM daily_temps GROUP BY ALL HAVING bool_and(precip = 0) FILTER (precip >= 0)),
         starts AS (SELECT site, date AS start_date FROM dry d WHERE NOT EXISTS (
                        SELECT * FROM dry WHERE site = d.site AND date = d.date - 1))
    SELECT dry.site, start_date, max(date) AS end_date, count(*) AS n_days, max(tmax) AS max_tmax
    FROM dry ASOF JOIN starts ON dry.site = starts.site AND date >= start_date
    GROUP BY ALL
"""


def site_heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's runs of three or more days with highs above the seasonal 90th percentile."""
    return warming.find_heat_waves(_days(spark, data_dir))


SITE_HEAT_WAVES_SQL = f"""
    WITH highs AS (
        SELECT site, make_date(year, 1, 1) + (doy - 1) AS date, dayofyear(date) % 365 AS step,
               max(tmax) AS tmax
        FROM {sql.COMPLETE_DAYS} GROUP BY site, make_date(year, 1, 1) + (doy - 1)),
    thresholds AS (
        SELECT site, (step + shift + 365) % 365 AS step,
               list(tmax ORDER BY tmax)[(9 * count(*) + 9) // 10] AS threshold
        FROM highs, range(-7, 8) shifts(shift) GROUP BY 1, 2 HAVING count(*) >= 20),
    hot AS (
        SELECT *, date - (row_number() OVER (PARTITION BY site ORDER BY date))::INTEGER AS wave
        FROM highs JOIN thresholds USING (site, step) WHERE tmax > threshold)
    SELECT site, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days,
           max(tmax) AS max_tmax, sum(tmax - threshold) AS excess
    FROM hot GROUP BY site, wave HAVING n_days >= 3
"""


def network_warming_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate network-wide yearly anomalies, robust to sites that open, close or miss months."""
    return warming.fit_yearly_anomalies(_days(spark, data_dir))


def _days(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.filter_complete_days(read_table(spark, data_dir, "daily_temps"))


def _overall_weather_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily.rain_and_temperature_stats(_days(spark, data_dir), per=[])
