"""Fit and apply annual temperature curves for stations and hemispheres.

Curves are fitted to raw readings by day of the year, pooling all years.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherwork.functions.bits import bit_mask
from weatherwork.functions.dates import DAYS_PER_YEAR, harmonics
from weatherwork.operators.features import with_features
from weatherwork.operators.joins import lookup_join
from weatherwork.operators.moments import (
    fit_plane,
    moments,
    plane_bias,
    plane_rmse,
    merge_moments,
)
from weatherwork.operators.seasonal import BY_DAY, MIN_STEPS, amplitude
from weatherwork.plans.readings import (
    HIGH,
    LOW,
    STATION_DAY,
    is_measure,
    filter_valid_readings,
)

MIN_CURVE_VALUES = 20
OUTLIER_RMSES = 3
# Prevents floating-point error from producing outliers when the curve fits exactly.
OUTLIER_MARGIN = 1e-6
FIRST_TEST_YEAR = 2017


def with_harmonics(readings: DataFrame) -> DataFrame:
    """Add the day of the year as `doy` and its cyclical encoding as `doy_sin` and `doy_cos`."""
    doy = F.dayofyear("date")
    sine, cosine = harmonics(doy)
    return readings.withColumns({"doy": doy, "doy_sin": sine, "doy_cos": cosine})


def day_of_year_means(observations: DataFrame) -> DataFrame:
    """Compute the mean high and mean low for each day of the year."""
    by_day = filter_valid_readings(observations, HIGH, LOW).groupBy(
        "measure", F.dayofyear("date").alias("doy")
    )
    return by_day.agg(
        F.count("*").alias("n_values"), F.avg("value").alias("mean_value")
    )


def station_amplitudes(observations: DataFrame) -> DataFrame:
    """Return each station's curve coefficients and amplitude, separately for highs and lows."""
    return _fit_curves(
        filter_valid_readings(observations, HIGH, LOW), ["sid", "measure"]
    ).select(
        "sid",
        "measure",
        "n_values",
        "curve.*",
        amplitude(F.col("curve")).alias("amplitude"),
    )


def hemisphere_curves(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Fit separate curves to the highs and lows of each hemisphere.

    Readings are pre-aggregated per station before the join, then merged by hemisphere.
    """
    hemispheres = stations.where(F.col("lat").isNotNull()).select(
        "sid", F.when(F.col("lat") >= 0, "north").otherwise("south").alias("hemisphere")
    )
    station_sums = _seasonal_sums(
        filter_valid_readings(observations, HIGH, LOW), ["sid", "measure"]
    ).join(hemispheres, "sid")
    steps = BY_DAY.merge_steps(F.col("steps")).alias("steps")
    curve = F.col("curve")
    return BY_DAY.with_curve(
        merge_moments(station_sums, ["hemisphere", "measure"], ["m"], steps)
    ).select(
        "hemisphere",
        "measure",
        "n_values",
        "curve.*",
        amplitude(curve).alias("amplitude"),
        plane_rmse(curve, F.col("m")).alias("rmse"),
    )


def fit_overall_curve(observations: DataFrame, measure: str = HIGH) -> DataFrame:
    """Fit one curve (a, b, c, amplitude) to all readings of a measure using MLlib.

    The result is empty if the fit is underdetermined.
    """
    readings = with_harmonics(
        filter_valid_readings(observations, measure).select("date", "value")
    )
    coefficients = []
    if readings.select(F.col("doy") % DAYS_PER_YEAR).distinct().count() >= MIN_STEPS:
        features = with_features(readings, ["doy_sin", "doy_cos"])
        model = LinearRegression(labelCol="value", solver="normal").fit(features)
        coefficients.append((*map(float, model.coefficients), model.intercept))
    curve = observations.sparkSession.createDataFrame(
        coefficients, "a double, b double, c double"
    )
    return curve.withColumn("amplitude", F.hypot("a", "b"))


def fitted_highs(observations: DataFrame) -> DataFrame:
    """Return each high with its station's fitted value, flagging large residuals as outliers."""
    highs = filter_valid_readings(observations, HIGH)
    readings = highs.select(*STATION_DAY, F.dayofyear("date").alias("doy"), "value")
    abs_residual = F.abs(F.col("value") - F.col("fitted"))
    return (
        lookup_join(readings, _fit_high_curves(observations), ["sid"])
        .withColumn("fitted", BY_DAY.value_at(F.col("curve"), F.col("doy")))
        .withColumn(
            "outlier", abs_residual > OUTLIER_MARGIN + OUTLIER_RMSES * F.col("rmse")
        )
        .drop("curve", "rmse")
    )


def impute_missing_highs(observations: DataFrame) -> DataFrame:
    """Estimate the high from the station's curve for days that have a low but no high."""
    days_missing_high = (
        filter_valid_readings(observations, HIGH, LOW)
        .groupBy(STATION_DAY)
        .agg(
            F.avg("value").alias("tmin"), F.bool_or(is_measure(HIGH)).alias("has_high")
        )
        .where(~F.col("has_high"))
    )
    estimate = BY_DAY.value_at(F.col("curve"), F.dayofyear("date"))
    joined = days_missing_high.join(_fit_high_curves(observations), "sid")
    return joined.select(*STATION_DAY, "tmin", estimate.alias("est_tmax"))


def backtest_curves(
    observations: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Fit each station's curve on earlier highs and test on later ones against a training-mean baseline.

    Error metrics are derived from the test set's moments, so fitting and evaluation share
    a single scan. Training data must cover all four quarters.
    """
    is_train = F.col("trains")
    n_quarters = F.bit_count(F.bit_or(F.when(is_train, bit_mask(F.quarter("date")))))
    train = F.col("train")
    test = F.col("test")
    curve = F.col("curve")
    baseline_bias = train["mean_y"] - test["mean_y"]
    return (
        with_harmonics(filter_valid_readings(observations, HIGH))
        .withColumn("trains", F.year("date") < first_test_year)
        .groupBy("sid")
        .agg(
            _curve_moments(among=is_train).alias("train"),
            _curve_moments(among=~is_train).alias("test"),
            n_quarters.alias("n_quarters"),
        )
        .where(
            (train["n"] >= MIN_CURVE_VALUES)
            & (F.col("n_quarters") == 4)
            & (test["n"] > 0)
        )
        .withColumn("curve", fit_plane(train))
        .select(
            "sid",
            train["n"].alias("n_train"),
            test["n"].alias("n_test"),
            plane_rmse(curve, test).alias("rmse"),
            plane_bias(curve, test).alias("bias"),
            F.sqrt(test["cov_y_y"] + baseline_bias**2).alias("baseline_rmse"),
        )
    )


def _curve_moments(among: Column) -> Column:
    """Aggregate the moments of rows matching `among`. Requires the `with_harmonics` columns."""
    terms = {"u": "doy_sin", "v": "doy_cos", "y": "value"}
    return moments(
        **{name: F.when(among, F.col(column)) for name, column in terms.items()}
    )


def _seasonal_sums(readings: DataFrame, keys: list[str]) -> DataFrame:
    return BY_DAY.sums(readings, keys, F.dayofyear("date"), F.col("value"))


def _fit_curves(readings: DataFrame, keys: list[str]) -> DataFrame:
    return BY_DAY.with_curve(_seasonal_sums(readings, keys)).where(
        F.col("n_values") >= MIN_CURVE_VALUES
    )


def _fit_high_curves(observations: DataFrame) -> DataFrame:
    return (
        _fit_curves(filter_valid_readings(observations, HIGH), ["sid"])
        .where(BY_DAY.is_determined(F.col("steps")))
        .select("sid", "curve", plane_rmse(F.col("curve"), F.col("m")).alias("rmse"))
    )
