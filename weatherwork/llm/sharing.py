"""Broadcast models of bounded size to executors."""

from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")


class PortableBroadcast(Generic[T]):
    """A broadcast variable that, unlike Spark's, also serializes the value's class definitions."""

    def __init__(self, spark: SparkSession, value: T):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))
        self._value = None

    @property
    def value(self) -> T:
        """The broadcast value, deserialized once per task."""
        if self._value is None:
            self._value = cloudpickle.loads(self._pickled.value)
        return self._value
