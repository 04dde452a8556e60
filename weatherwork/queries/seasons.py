"""Queries that fit seasonal temperature curves to the stored observations."""

from pyspark.sql import DataFrame, SparkSession

from weatherwork.plans import seasons
from weatherwork.plans.readings import HIGH, filter_valid_readings
from weatherwork.queries import sql_parts as sql
from weatherwork.sources.tables import read_table, read_tables


def highs_with_harmonics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add day-of-year sine and cosine features to valid TMAX readings for curve fitting."""
    tmax_df = filter_valid_readings(read_table(spark, data_dir, "observations"), HIGH)
    return seasons.with_harmonics(tmax_df.select("sid", "date", "value"))


HIGHS_WITH_HARMONICS_SQL = f"""
    SELECT sid, date, value, dayofyear(date)::INTEGER AS doy,
           sin(2 * pi() * doy / 365) AS doy_sin, cos(2 * pi() * doy / 365) AS doy_cos
    FROM {sql.valid_readings("TMAX")}
"""


def day_of_year_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean TMAX and TMIN by day of year for comparison with a fitted curve."""
    return seasons.day_of_year_means(read_table(spark, data_dir, "observations"))


DAY_OF_YEAR_MEANS_SQL = f"""
    SELECT measure, dayofyear(date)::INTEGER AS doy, count(*) AS n_values, avg(value) AS mean_value
    FROM {sql.valid_readings("TMAX", "TMIN")} GROUP BY ALL
"""


def overall_high_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a single seasonal curve to all TMAX readings with MLlib."""
    return seasons.fit_overall_curve(read_table(spark, data_dir, "observations"))


OVERALL_HIGH_CURVE_SQL = f"""
    SELECT a, b, c, amplitude FROM {sql.seasonal_curves(sql.valid_readings("TMAX"), "measure")} WHERE a IS NOT NULL
"""


def seasonal_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit separate TMAX and TMIN seasonal curves for each hemisphere."""
    observations_df, stations_df = read_tables(
        spark, data_dir, "observations", "stations"
    )
    return seasons.hemisphere_curves(observations_df, stations_df)


SEASONAL_CURVE_FIT_SQL = f"""
    WITH readings AS (SELECT if(lat >= 0, 'north', 'south') AS hemisphere, measure, date, value
                      FROM {sql.valid_readings("TMAX", "TMIN")} JOIN stations USING (sid)
                      WHERE lat IS NOT NULL)
    SELECT hemisphere, measure, n_values, a, b, c, amplitude,
           sqrt(avg(({sql.CURVE_AT_DATE} - value) ** 2)) AS rmse
    FROM {sql.seasonal_curves("readings", "hemisphere, measure")} JOIN readings USING (hemisphere, measure)
    GROUP BY ALL
"""


def station_seasonal_amplitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's seasonal curve coefficients and amplitude for TMAX and TMIN."""
    return seasons.station_amplitudes(read_table(spark, data_dir, "observations"))


STATION_SEASONAL_AMPLITUDE_SQL = f"""
    SELECT * FROM {sql.seasonal_curves(sql.valid_readings("TMAX", "TMIN"), "sid, measure")} WHERE n_values >= 20
"""


def seasonal_fitted_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each TMAX reading with its station's fitted value and an outlier flag."""
    return seasons.fitted_highs(read_table(spark, data_dir, "observations"))


SEASONAL_FITTED_HIGHS_SQL = f"""
    WITH highs AS {sql.valid_readings("TMAX")}
    SELECT *, abs(value - fitted)
              > 1e-6 + 3 * sqrt(avg((value - fitted) ** 2) OVER (PARTITION BY sid)) AS outlier
    FROM (SELECT sid, date, dayofyear(date)::INTEGER AS doy, value, {sql.CURVE_AT_DATE} AS fitted
          FROM highs JOIN {sql.seasonal_curves("highs", "sid")} USING (sid)
          WHERE n_values >= 20 AND a IS NOT NULL)
"""


def seasonal_forecast_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each station's TMAX curve from 2017 onward against a training-mean baseline."""
    return seasons.backtest_curves(read_table(spark, data_dir, "observations"))


SEASONAL_FORECAST_CHECK_SQL = f"""
    WITH highs AS {sql.valid_readings("TMAX")},
         train AS (SELECT * FROM highs WHERE year(date) < 2017),
         means AS (SELECT sid, avg(value) AS mean FROM train GROUP BY sid
                   HAVING count(*) >= 20 AND count(DISTINCT quarter(date)) = 4)
    SELECT sid, n_values AS n_train, count(*) AS n_test,
           sqrt(avg(({sql.CURVE_AT_DATE} - value) ** 2)) AS rmse,
           avg({sql.CURVE_AT_DATE} - value) AS bias, sqrt(avg((mean - value) ** 2)) AS baseline_rmse
    FROM highs JOIN means USING (sid) JOIN {sql.seasonal_curves("train", "sid")} USING (sid)
    WHERE year(date) >= 2017 GROUP BY ALL
"""


def fill_missing_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute TMAX from the station's seasonal curve for days that have TMIN but no TMAX."""
    return seasons.impute_missing_highs(read_table(spark, data_dir, "observations"))


FILL_MISSING_HIGHS_SQL = f"""
    WITH highs AS {sql.valid_readings("TMAX")}
    SELECT sid, date, avg(value) AS tmin, {sql.CURVE_AT_DATE} AS est_tmax
    FROM {sql.valid_readings("TMIN")} ANTI JOIN highs USING (sid, date)
    JOIN {sql.seasonal_curves("highs", "sid")} USING (sid)
    WHERE n_values >= 20 AND a IS NOT NULL GROUP BY ALL
"""
