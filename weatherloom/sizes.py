"""DataFrame size estimation. PySpark doesn't expose the optimizer's statistics, so they are read from the JVM."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_UNKNOWN_BYTES = 2**50


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. Inputs of unknown size are treated as very large."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether that estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= broadcast_limit(df.sparkSession)


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are turned off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def input_bytes(df: DataFrame) -> int:
    """Return the largest known input size of ``df``. Unlike ``estimated_bytes``, this is not inflated by joins."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    return max((size for size in sizes if size < _UNKNOWN_BYTES), default=0)


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size setting, such as '128m', in bytes."""
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(key)
    )
