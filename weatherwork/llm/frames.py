"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherwork.operators.joins import Lookup
from weatherwork.workspace import checkpoint


def sanitize_text(text_col: str) -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8 sequences."""
    return F.make_valid_utf8(F.coalesce(text_col, F.lit("")))


def to_utf8_bytes(text_col: str) -> Column:
    """Cast a text column to binary, treating null as empty."""
    return F.coalesce(text_col, F.lit("")).cast("binary")


def document_key(id_col: str, text_col: str) -> Column:
    """Build a join key from the id and text hash, so it works even with null or duplicate ids."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))


def filter_documents(docs: DataFrame, key: Column, keys: Lookup, how: str) -> DataFrame:
    """Filter documents with a `semi` or `anti` join of `key` against the single-column `keys`.

    Document texts are shuffled only if the measured size of `keys` is too large to broadcast.
    """
    packed = docs.select(key.alias("key"), F.struct("*").alias("row"))
    return packed.join(keys.hinted.toDF("key"), "key", how).select("row.*")


def shuffle_join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: str | list[str]
) -> DataFrame:
    """Left-join a checkpointed `lookup` with one row per key, without broadcasting it.

    Both sides feed the sort-merge join directly from a shuffle. Adaptive query execution (AQE)
    needs this plan shape to split a skewed key in `df` across several tasks.
    """
    return df.join(lookup.hint("merge"), join_keys, "left")


def with_running_totals(
    df: DataFrame, order_cols: list[str], **amounts: Column
) -> DataFrame:
    """Add a running total over all preceding rows for each named integer column in `amounts`.

    `order_cols` must have no ties. Rows are range-partitioned, and each partition is offset by
    the totals of the partitions before it. `df` is read twice, so materialise it first.
    """
    partitioned = df.repartitionByRange(*order_cols).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = checkpoint(partitioned)
    sums = [F.sum(amount).alias(name) for name, amount in amounts.items()]
    totals = {
        row["range"]: row for row in partitioned.groupBy("range").agg(*sums).collect()
    }
    window = (
        Window.partitionBy("range")
        .orderBy(order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    for name, amount in amounts.items():
        subtotals = (
            totals[k][name] if k in totals else 0 for k in range(max(totals, default=0))
        )
        offsets = ", ".join(f"{offset}L" for offset in accumulate(subtotals, initial=0))
        partition_offset = F.get(F.expr(f"array({offsets})"), F.col("range"))
        partitioned = partitioned.withColumn(
            name, partition_offset + F.sum(amount).over(window) - amount
        )
    return partitioned.drop("range")


def unpack(packed: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the `row` struct and append `extra_cols`, which replace fields of the same name."""
    fields = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return packed.select(
        *(packed["row"].getField(name).alias(name) for name in fields), *extra_cols
    )
