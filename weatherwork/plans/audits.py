"""Data quality audits for records that other jobs would drop, duplicate or mismatch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherwork.functions.bits import bit_mask, bit_word_index
from weatherwork.functions.series import area_code
from weatherwork.operators.joins import lookup_join
from weatherwork.plans.readings import (
    HIGH,
    LOW,
    RAIN,
    READING_KEY,
    has_min_readings,
    has_complete_key,
    is_measure,
    when_measure,
)
from weatherwork.sources.layout import MISSING_VALUE, TOO_FEW_FIELDS, UNREADABLE
from weatherwork.sources.weather_files import DAILY_HEADER, DAILY_LAYOUT

HEADER = "header"


def audit_daily_files(lines: DataFrame) -> DataFrame:
    """Count the lines of each daily weather file by parse outcome."""
    reason = F.col("reason")
    is_valid = reason.isNull()
    count_conditions = {
        "n_lines": F.lit(True),
        "n_headers": reason == HEADER,
        "n_short": reason == TOO_FEW_FIELDS,
        "n_missing": reason == MISSING_VALUE,
        "n_unreadable": reason.startswith(UNREADABLE),
        "n_kept": is_valid,
        "n_unknown_precip": is_valid & (F.col("precip") < 0),
    }
    doy = F.when(is_valid, F.col("doy"))
    partial_counts = (
        DAILY_LAYOUT.parse(lines)
        .lines.withColumn(
            "reason",
            F.when(F.col("line").contains(DAILY_HEADER), HEADER).otherwise(reason),
        )
        .groupBy(
            "file_name",
            F.when(is_valid, F.col("year")).alias("year"),
            bit_word_index(doy),
        )
        .agg(
            *_conditional_counts(count_conditions),
            F.bit_or(bit_mask(doy)).alias("days"),
        )
    )
    return partial_counts.groupBy("file_name").agg(
        *map(_sum_column, count_conditions),
        (F.sum("n_kept") - _bitmap_cardinality(F.col("days"))).alias("n_repeated"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def find_key_conflicts(observations: DataFrame) -> DataFrame:
    """Find duplicate (station, date, measure) keys and flag those with conflicting values.

    Most keys are unique. Counting only the key hashes first keeps those rows out of
    the two wide shuffles that a distinct count requires.
    """
    readings = observations.where(has_complete_key()).withColumn(
        "key_hash", F.xxhash64(*READING_KEY)
    )
    duplicate_hashes = (
        readings.groupBy("key_hash").count().where(F.col("count") > 1).drop("count")
    )
    value = F.col("value")
    return (
        lookup_join(readings.drop("received_at"), duplicate_hashes, ["key_hash"])
        .groupBy(READING_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(value.isNull()).alias("n_null"),
            F.count_distinct(value).alias("n_distinct"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
        .where(F.col("n_rows") > 1)
        .withColumn("conflicting", F.col("n_distinct") > 1)
    )


def station_coverage(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Report coverage per station, including those with no readings or missing from `stations`."""
    count_conditions = {
        "n_rows": F.lit(True),
        "n_tmax": is_measure(HIGH),
        "n_tmin": is_measure(LOW),
        "n_prcp": is_measure(RAIN),
    }
    epoch_day = F.unix_date("date")
    coverage = (
        observations.where(F.col("sid").isNotNull())
        .withColumn("day", bit_mask(epoch_day))
        .groupBy("sid", bit_word_index(epoch_day))
        .agg(
            *_conditional_counts(count_conditions),
            F.bit_or("day").alias("days"),
            F.bit_or(when_measure(HIGH, "day"))
            .bitwiseAND(F.bit_or(when_measure(LOW, "day")))
            .alias("paired_days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .groupBy("sid")
        .agg(
            *map(_sum_column, count_conditions),
            _bitmap_cardinality(F.col("days")).alias("n_dates"),
            _bitmap_cardinality(F.col("paired_days")).alias("n_paired_dates"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
    return (
        stations.select("sid", F.lit(True).alias("listed"))
        .join(coverage, "sid", "full")
        .fillna(0)
        .fillna(False)
        .withColumn(
            "enough",
            has_min_readings(F.col("n_tmax"), F.col("n_tmin"), F.col("n_prcp")),
        )
    )


def audit_labor_catalog(
    series_values: DataFrame, catalog: DataFrame, areas: DataFrame
) -> DataFrame:
    """Return one row per inconsistency between a series' values, catalogue entry and area."""
    code = F.col("code")
    n_values = F.coalesce("count", F.lit(0))
    in_catalog = code.isNotNull()
    checks = {
        "no_series": ~in_catalog,
        "no_figures": n_values == 0,
        "no_area": in_catalog & F.col("has_area").isNull(),
        "area_mismatch": in_catalog & ~code.eqNullSafe(F.col("area")),
    }
    violations = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return (
        catalog.select("id", "area", area_code(F.col("id")).alias("code"))
        .join(areas.select("code", F.lit(True).alias("has_area")), "code", "left")
        .join(series_values.groupBy("id").count(), "id", "full")
        .select(
            "id", F.explode(violations).alias("problem"), n_values.alias("n_figures")
        )
    )


def audit_series_titles(catalog: DataFrame, areas: DataFrame) -> DataFrame:
    """For each series with a known area, check whether its title contains the area name."""
    series_with_area = catalog.withColumn("code", area_code(F.col("id"))).join(
        areas, "code"
    )
    title_contains_area = F.col("title").contains(F.col("text")).alias("names_area")
    return series_with_area.select("id", "title", "text", title_contains_area)


def _conditional_counts(conditions: dict[str, Column]) -> list[Column]:
    return [F.count_if(condition).alias(name) for name, condition in conditions.items()]


def _bitmap_cardinality(masks: Column) -> Column:
    """Return an aggregate expression that counts the set bits across a bitmap's words."""
    return F.coalesce(F.sum(F.bit_count(masks)), F.lit(0))


def _sum_column(name: str) -> Column:
    return F.sum(name).alias(name)
