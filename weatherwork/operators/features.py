"""Feature vector assembly for MLlib."""

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame


def with_features(df: DataFrame, feature_cols: list[str]) -> DataFrame:
    """Assemble `feature_cols`, which must be non-null, into an MLlib `features` vector column."""
    return VectorAssembler(inputCols=feature_cols, outputCol="features").transform(df)
