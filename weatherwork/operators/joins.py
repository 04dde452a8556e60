"""Inner equi-joins that handle heavily skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructType

from weatherwork.workspace import checkpoint, checkpoint_with_metrics

BROADCAST_SETTING = "spark.weatherwork.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Target rows per salt bucket (band). A key with more rows on either side is skewed and salted.
LOOKUP_BAND_ROWS = 1_000_000
PAIRING_BAND_ROWS = 2_000
MAX_BANDS = 10_000
# A lookup table with more rows than this for one key is salted into buckets of this size.
MAX_MATCHES = 1_000
# Rows sampled per salt bucket when detecting skewed keys.
SAMPLED_PER_BAND = 20
# Target rows per partition for large tables, which bounds how much each task must sort.
TASK_ROWS = 1_000_000


@dataclass(frozen=True)
class Lookup:
    """A lookup table with a measured upper bound on its size, used to choose a join strategy.

    `most_per_key` is the approximate maximum row count per join key. If unknown, it is
    computed at join time.
    """

    rows: DataFrame
    n_bytes: int
    most_per_key: int | None = None
    metrics: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str] = (), **metrics: Column
    ) -> "Lookup":
        """Checkpoint `df`, collecting its size and any additional aggregate `metrics`.

        If join `keys` are given, a frequent-items sketch estimates the row count of the most
        frequent key in the same pass.
        """
        if keys:
            top_key = F.get(
                F.call_function("approx_top_k", F.xxhash64(*keys), F.lit(1)), 0
            )
            metrics["most_per_key"] = F.zeroifnull(top_key["count"])
        checkpointed_df, observed = checkpoint_with_metrics(
            df, n_bytes=_estimate_total_bytes(df), **metrics
        )
        return cls(
            checkpointed_df,
            observed.pop("n_bytes"),
            observed.pop("most_per_key", None),
            observed,
        )

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows."""
        return self.n_bytes == 0

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is within the broadcast size limit."""
        limit = self.rows.sparkSession.conf.get(
            BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        return self.n_bytes <= int(limit)

    @property
    def hinted(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is within the size limit."""
        return F.broadcast(self.rows) if self.fits_broadcast else self.rows

    def join_to(
        self, fact_df: DataFrame, keys: list[str], costly: bool = False
    ) -> DataFrame:
        """Join to `fact_df`, using a broadcast join if this table is small and a skew join if not.

        High fan-out keys also require the skew join, because a broadcast would leave the
        multiplied rows in the few tasks that read them. Skew detection scans `fact_df` an
        extra time, so set `costly` to checkpoint it first if it is expensive to recompute.
        """
        has_high_fanout = self._most_per_key(keys) > MAX_MATCHES
        if self.fits_broadcast and not has_high_fanout:
            return fact_df.join(self.hinted, keys)
        band_rows = MAX_MATCHES if has_high_fanout else LOOKUP_BAND_ROWS
        return skew_join(
            checkpoint(fact_df) if costly else fact_df, self.rows, keys, band_rows
        )

    def _most_per_key(self, keys: list[str]) -> int:
        if self.most_per_key is not None:
            return self.most_per_key
        return self.rows.groupBy(keys).count().agg(F.max("count")).first()[0] or 0


def lookup_join(fact_df: DataFrame, lookup_df: DataFrame, keys: list[str]) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table of unknown size and fan-out."""
    return Lookup.measure(lookup_df, keys).join_to(fact_df, keys)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    band_rows: int = PAIRING_BAND_ROWS,
) -> DataFrame:
    """Join two tables whose keys may be skewed on either or both sides."""
    left, right, join_keys = salt_skewed_keys(left, right, keys, band_rows)
    # Force a sort-merge join: Spark underestimates exploded and highly compressed data
    # and could otherwise broadcast it.
    return left.hint("merge").join(right, join_keys).drop("left_band", "right_band")


def salt_skewed_keys(
    left: DataFrame, right: DataFrame, keys: list[str], band_rows: int
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both tables with their skewed keys salted, and the columns to join them on.

    Each side of a skewed key is split into salt buckets of about `band_rows` rows. Every
    pair of left and right buckets gets its own join key, so each match is produced exactly
    once and the work is spread across tasks. Other keys are neither salted nor replicated.
    The partition count scales with the input and can exceed `spark.sql.shuffle.partitions`.

    The salt depends on row values, so they must be deterministic across task retries:
    checkpoint any input that contains newly computed floating-point sums.
    """
    bucket_counts, n_rows = _estimate_salt_buckets(left, right, keys, band_rows)
    if bucket_counts.is_empty:
        if n_rows // TASK_ROWS <= _get_shuffle_partitions(left):
            return left, right, keys
        return (
            repartition_by_row_count(left, keys, n_rows),
            repartition_by_row_count(right, keys, n_rows),
            keys,
        )
    salted_keys = [*keys, "left_band", "right_band"]
    left = repartition_by_row_count(
        _salt_and_replicate(left, bucket_counts.hinted, keys, "left", "right"),
        salted_keys,
        n_rows,
    )
    right = repartition_by_row_count(
        _salt_and_replicate(right, bucket_counts.hinted, keys, "right", "left"),
        salted_keys,
        n_rows,
    )
    return left, right, salted_keys


def repartition_by_row_count(
    df: DataFrame, keys: list[str], n_rows: int = 0
) -> DataFrame:
    """Repartition by `keys` so Spark doesn't coalesce small but compute-heavy partitions.

    Given an estimated total of `n_rows`, partitions are limited to roughly `TASK_ROWS` rows.
    """
    return df.repartition(max(_get_shuffle_partitions(df), n_rows // TASK_ROWS), *keys)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of `df`."""
    fixed_bytes, string_cols = _get_record_layout(df.schema, prefix="")
    row_bytes = sum(
        (F.coalesce(F.octet_length(column), F.lit(0)) for column in string_cols),
        F.lit(fixed_bytes),
    )
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def _get_record_layout(schema: StructType, prefix: str) -> tuple[int, list[str]]:
    """Return a record's fixed size in bytes and the paths of its variable-length string fields."""
    fixed_bytes, string_cols = 8 + 8 * len(schema), []
    for struct_field in schema:
        data_type = struct_field.dataType
        path = prefix + struct_field.name
        if isinstance(data_type, StructType):
            nested_bytes, nested_string_cols = _get_record_layout(data_type, f"{path}.")
            fixed_bytes = fixed_bytes + nested_bytes
            string_cols = string_cols + nested_string_cols
        elif isinstance(data_type, StringType):
            string_cols.append(path)
        elif not isinstance(data_type, AtomicType):
            raise TypeError(f"cannot size column {path} of type {data_type}")
    return fixed_bytes, string_cols


def _estimate_salt_buckets(
    left: DataFrame, right: DataFrame, keys: list[str], band_rows: int
) -> tuple[Lookup, int]:
    """Estimate the salt bucket counts per skewed key and the combined row count of both tables.

    The estimates only affect load balancing, never the join result.
    """

    def count_buckets(side_filter: Column) -> Column:
        return F.least(
            F.ceil(F.count_if(side_filter) / samples_per_bucket), F.lit(MAX_BANDS)
        ).cast("int")

    samples_per_bucket = min(SAMPLED_PER_BAND, band_rows)
    is_left = F.col("is_left")
    observation = Observation()
    bucket_counts_df = (
        left.select(*keys, F.lit(True).alias("is_left"))
        .union(right.select(*keys, F.lit(False)))
        .dropna(subset=keys)
        .sample(fraction=samples_per_bucket / band_rows, seed=0)
        .groupBy(keys)
        .agg(
            count_buckets(is_left).alias("left_bands"),
            count_buckets(~is_left).alias("right_bands"),
            F.count("*").alias("n_sampled"),
        )
        .observe(observation, F.zeroifnull(F.sum("n_sampled")).alias("n_rows"))
        .drop("n_sampled")
    )
    skewed_keys = Lookup.measure(
        bucket_counts_df.where(F.greatest("left_bands", "right_bands") > 1)
    )
    return skewed_keys, observation.get["n_rows"] * band_rows // samples_per_bucket


def _salt_and_replicate(
    df: DataFrame, skewed_keys_df: DataFrame, keys: list[str], own: str, other: str
) -> DataFrame:
    """Assign each row a salt bucket on its `own` side and replicate it per `other` side bucket."""
    own_buckets, other_buckets = (
        F.greatest(f"{side}_bands", F.lit(1)) for side in (own, other)
    )
    # Salting by row position spreads even exact duplicates, and sorting keeps it deterministic
    # on retry. Only rows with skewed keys need a salt, so the rest skip the sort.
    sorted_df = df.join(skewed_keys_df, keys).sortWithinPartitions(
        F.xxhash64(*df.columns), *df.columns
    )
    salted_df = sorted_df.withColumn(
        "salt", F.hash(F.monotonically_increasing_id())
    ).select(
        *df.columns,
        F.pmod("salt", own_buckets).alias(f"{own}_band"),
        F.explode(F.sequence(F.lit(0), other_buckets - 1)).alias(f"{other}_band"),
    )
    return salted_df.union(
        df.join(skewed_keys_df, keys, "anti").select(*df.columns, F.lit(0), F.lit(0))
    )
