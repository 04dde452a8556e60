"""Global row numbering and limits without a single-partition sort.

Rows are range-partitioned and checkpointed, which freezes the sampled partition
boundaries. Each partition's offset can then be computed from per-partition totals.
"""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherwork.workspace import checkpoint

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
ROW_ID_BITS = 33


def add_row_numbers(
    rows: DataFrame, order_cols: list[str], output_col: str
) -> DataFrame:
    """Sort rows ascending by `order_cols` and number them from 1. The sort key must be unique."""
    local_row_number = (
        F.monotonically_increasing_id().bitwiseAND(2**ROW_ID_BITS - 1) + 1
    )
    # Range partitioning samples the input in an extra pass, so checkpoint it to avoid recomputation.
    partitioned = checkpoint(
        _range_partition_and_sort(checkpoint(rows), order_cols).withColumn(
            output_col, local_row_number
        )
    )
    numbered = _with_partition_offsets(partitioned, F.count("*"))
    return numbered.withColumn(output_col, F.col(output_col) + F.col("offset")).drop(
        "range", "offset"
    )


def first_rows(rows: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` rows in ascending order of all columns, nulls first.

    Unlike a sort with a limit, this doesn't send `limit` rows from every task to a
    single task. Counts on the first column determine a cutoff, so only rows up to it
    are sorted, and duplicates are shuffled as one row with a count.
    """
    first_col = F.col(rows.columns[0])
    cutoff = (
        _limit_with_counts(rows.select(first_col), limit)
        .agg(F.max(first_col))
        .first()[0]
    )
    limited = _limit_with_counts(
        rows.where(first_col.isNull() | (first_col <= F.lit(cutoff))), limit
    )
    duplicates = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
    return limited.select(*rows.columns, duplicates).select(rows.columns)


def _limit_with_counts(rows: DataFrame, limit: int) -> DataFrame:
    """Deduplicate the first `limit` rows, recording each row's count within the limit in `copies`."""
    row_counts = rows.groupBy(rows.columns).agg(F.count("*").alias("copies"))
    partitioned = checkpoint(_range_partition_and_sort(row_counts, rows.columns))
    running_total = F.sum("copies").over(
        Window.partitionBy("range").orderBy(rows.columns)
    )
    return (
        _with_partition_offsets(partitioned, F.sum("copies"))
        .where(F.col("offset") < limit)
        .withColumn("room", limit - (F.col("offset") + running_total - F.col("copies")))
        .where(F.col("room") > 0)
        .select(*rows.columns, F.least("copies", "room").alias("copies"))
    )


def _range_partition_and_sort(rows: DataFrame, order_cols: list[str]) -> DataFrame:
    partitioned = rows.repartitionByRange(*order_cols).sortWithinPartitions(order_cols)
    return partitioned.withColumn("range", F.spark_partition_id())


def _with_partition_offsets(partitioned: DataFrame, size_agg: Column) -> DataFrame:
    """Add `offset`, the sum of `size_agg` over all preceding partitions.

    Only one row per shuffle partition is collected to the driver.
    """
    sizes = dict(sorted(partitioned.groupBy("range").agg(size_agg).collect()))
    offsets = pa.table(
        {
            "range": pa.array(sizes.keys(), pa.int32()),
            "offset": pa.array(
                list(accumulate(sizes.values(), initial=0))[:-1], pa.int64()
            ),
        }
    )
    return partitioned.join(
        F.broadcast(partitioned.sparkSession.createDataFrame(offsets)), "range"
    )
