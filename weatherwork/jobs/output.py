"""Helpers for writing, reading and previewing a job's output tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from weatherwork.session import run_concurrently
from weatherwork.sources.versioned import VersionedTable

PREVIEW_ROWS = 20
# The table of input lines that a job could not process.
REJECTED_TABLE = "rejected"


class Output:
    """An output directory of versioned tables."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")

    def table(self, name: str) -> VersionedTable:
        """Return a handle to the named table, which may not exist yet."""
        return VersionedTable(self._spark, f"{self.path}/{name}")

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.table(name).read()

    def publish(
        self, sort_orders: Mapping[str, list[str]] | None = None, /, **tables: DataFrame
    ) -> None:
        """Overwrite the named tables concurrently.

        A table listed in `sort_orders` is read back sorted by those columns.
        """

        def write_table(name: str) -> None:
            metadata = (
                {"ordered_by": sort_orders[name]}
                if sort_orders and name in sort_orders
                else {}
            )
            self.table(name).replace(tables[name], **metadata)

        run_concurrently(self._spark, *(partial(write_table, name) for name in tables))

    def preview(self, *names: str, n_rows: int = PREVIEW_ROWS) -> None:
        """Print the first rows of published tables without recomputing them."""
        for name in names:
            preview(name, self.read(name), n_rows)

    def report_rejected(self) -> None:
        """Print how many lines were rejected and where to find them."""
        print(
            f"{self.read(REJECTED_TABLE).count()} rejected lines are in {self.path}/{REJECTED_TABLE}"
        )


def preview(title: str, df: DataFrame, n_rows: int = PREVIEW_ROWS) -> None:
    """Print a title and the first `n_rows` rows of a DataFrame."""
    print(title)
    df.show(n_rows)
