"""Readers for the stored Parquet tables and the schemas used to validate all input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from weatherwork.sources.folder import HadoopDirectory
from weatherwork.sources.versioned import VersionedTable, is_versioned

SCHEMAS = {
    # One row per reading as received; a correction is a later row with the same key.
    "observations": (
        "sid string, date date, measure string, value double, received_at timestamp_ntz"
    ),
    # One row per station. Elevation is in meters, -999.9 if unknown.
    "stations": "sid string, lat double, lon double, elev double, name string",
    # One row per site and day, in inches and degrees Fahrenheit. Negative amounts mean unknown.
    "daily_temps": (
        "site string, day int, doy int, month int, year int, "
        "precip double, snow double, tave double, tmax double, tmin double"
    ),
    # One row per area and one row per time series, respectively.
    "labor_areas": "code string, text string",
    "labor_series": "id string, area string, measure string, title string",
    # One row per published value, including revisions. IDs may be padded with spaces.
    "labor_data": "id string, year int, period string, value double, received_at timestamp_ntz",
    # One row per ZIP code.
    "zip_codes": (
        "zip_code string, lat double, lon double, city string, state string, county string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table or line archive in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_as(
    spark: SparkSession, path: str, name: str, unneeded: Sequence[str] = ()
) -> DataFrame:
    """Read Parquet data or a versioned table with schema `name`, excluding `unneeded` columns."""
    if is_versioned(spark, path):
        return conform_to_schema(
            VersionedTable(spark, path).read(), path, name, unneeded
        )
    return conform_to_schema(spark.read.parquet(path), path, name, unneeded)


def conform_to_schema(
    df: DataFrame, path: str, name: str, unneeded: Sequence[str] = ()
) -> DataFrame:
    """Select the columns of table `name`, excluding those in `unneeded`.

    Raises ValueError if an expected column is missing or has the wrong type.
    """
    actual = dict(df.dtypes)
    expected = dict(map(str.split, SCHEMAS[name].split(",")))
    expected = {col: dtype for col, dtype in expected.items() if col not in unneeded}
    mismatches = [
        f"{col} {dtype}" for col, dtype in expected.items() if actual.get(col) != dtype
    ]
    if mismatches:
        raise ValueError(
            f"{path} can't serve as {name}: it lacks {', '.join(mismatches)}"
        )
    return df.select(*expected)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from a data directory."""
    return read_as(spark, table_path(data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from a data directory, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Register a data directory's tables as temporary views and run a Spark SQL statement."""
    directory = HadoopDirectory(spark, data_dir)
    for name in SCHEMAS:
        if directory.exists(f"{name}.parquet"):
            read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return spark.sql(statement)
