"""Shuffle small records in batched, compressed messages to avoid Spark's per-row overhead."""

import pickle
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from weatherwork.llm.arrays import iter_runs
from weatherwork.session import default_settings
from weatherwork.workspace import make_unique_path

MESSAGE_SCHEMA = "to long, sender long, content binary"
# Every job here writes its result to storage, so later jobs never need its shuffle files.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
MIN_CHUNK_SIZE = 2**17

Columns = list[np.ndarray]


def pack(arrays: Iterable[np.ndarray]) -> bytes:
    """Serialize and compress arrays as byte planes, which works well for sorted or small numbers."""
    planes = [(array.dtype.str, _to_byte_planes(array).tobytes()) for array in arrays]
    return zstandard.compress(pickle.dumps(planes), 1)


def unpack(payload: bytes) -> Columns:
    """Decompress and deserialize arrays encoded by `pack`."""
    return [
        _from_byte_planes(
            np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1), dtype
        )
        for dtype, data in pickle.loads(zstandard.decompress(payload))
    ]


def build_message_table(
    destinations: Iterable[int], sender: int, payloads: list[bytes]
) -> pa.Table:
    """Build an Arrow table matching `MESSAGE_SCHEMA`, with one row per payload."""
    return pa.table(
        {
            "to": pa.array(destinations, pa.int64()),
            "sender": np.full(len(payloads), sender, dtype=np.int64),
            "content": pa.array(payloads, pa.binary()),
        }
    )


def serialize_records(
    columns: Columns, destinations: np.ndarray, sender: int
) -> pa.Table:
    """Serialize each run of consecutive records with the same destination into one message."""
    header = "".join(column.dtype.char for column in columns).encode() + b" "
    planes = np.concatenate([_to_byte_planes(column) for column in columns])
    runs = list(iter_runs(destinations))
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = [header + compressor.compress(planes[:, run].copy()) for run in runs]
    return build_message_table(
        [destinations[run.start] for run in runs], sender, payloads
    )


def deserialize_records(messages: pa.Table) -> tuple[Columns, np.ndarray]:
    """Deserialize one or more messages into columns and per-record senders, preserving order."""
    decompressor = zstandard.ZstdDecompressor()
    chunks = []
    for payload in messages["content"].to_pylist():
        dtype_codes, _, data = payload.partition(b" ")
        chunks.append(np.frombuffer(decompressor.decompress(data), np.uint8))
    offsets = np.cumsum([np.dtype(code).itemsize for code in dtype_codes.decode()])
    planes = np.concatenate(
        [chunk.reshape(offsets[-1], -1) for chunk in chunks], axis=1
    )
    columns = list(
        map(_from_byte_planes, np.split(planes, offsets[:-1]), dtype_codes.decode())
    )
    record_counts = [len(chunk) // offsets[-1] for chunk in chunks]
    return columns, np.repeat(messages["sender"].to_numpy(), record_counts)


def group_by_destination(messages: DataFrame) -> GroupedData:
    """Group messages by destination. Groups are few and large, so they go to tasks round-robin."""
    n_tasks = _get_shuffle_partitions(messages.sparkSession)
    assigned_df = messages.withColumn("task", (F.col("to") % n_tasks).cast("int"))
    return assigned_df.repartitionById(n_tasks, "task").groupBy("task", "to")


def choose_chunk_size(spark: SparkSession, total_size: int, max_size: int) -> int:
    """Return `max_size`, or a smaller chunk size (down to `MIN_CHUNK_SIZE`) to keep all tasks busy."""
    return min(
        max(total_size // _get_shuffle_partitions(spark), MIN_CHUNK_SIZE), max_size
    )


class ScratchStorage:
    """Intermediate tables in shared storage, which a job deletes once it no longer needs them."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[str] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """Write `df` to a new Parquet directory and return a DataFrame that reads from it."""
        self._folders.append(make_unique_path(self._spark, "scratch"))
        df.write.option("parquet.enable.dictionary", "false").parquet(self._folders[-1])
        return self._spark.read.schema(df.schema).parquet(self._folders[-1])

    def replace(self, df: DataFrame) -> DataFrame:
        """Materialize `df`, then delete all previously written scratch tables."""
        materialized_df = self.keep(df)
        hadoop_conf = self._spark._jsparkSession.sessionState().newHadoopConf()
        while len(self._folders) > 1:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folders.pop(0))
            path.getFileSystem(hadoop_conf).delete(path, True)
        return materialized_df


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[ScratchStorage]:
    """Yield a `ScratchStorage`, with shuffle files cleaned up after each job inside the context."""
    with default_settings(spark, SHUFFLE_CLEANUP_CONF):
        yield ScratchStorage(spark)


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _to_byte_planes(array: np.ndarray) -> np.ndarray:
    return (
        np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T.copy()
    )


def _from_byte_planes(planes: np.ndarray, kind: str) -> np.ndarray:
    return np.stack(list(planes), axis=1).view(kind).ravel()
