"""Helpers for concurrent job submission and input partitioning."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run actions concurrently so small jobs can use idle cores, and return results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition an input that is expensive to parse if it has too few splits to use all cores.

    An input with more splits than cores is returned unchanged, so large inputs avoid the shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() > num_cores:
        return df
    return df.repartition(num_cores)


def with_fixed_splits(df: DataFrame) -> DataFrame:
    """Return a file scan whose splits stay the same even if executors are added or removed."""
    spark = df.sparkSession
    java_df = spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema())
    return DataFrame(java_df, spark)
