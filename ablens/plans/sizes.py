"""Size checks for choosing a query plan. They use Spark's estimates and do not scan data."""

from pyspark.sql import DataFrame, SparkSession


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate from the source files. Join outputs are heavily overestimated."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a DataFrame is small enough to broadcast, and therefore too small for skew to matter."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions for joins and aggregations."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def get_parallelism(spark: SparkSession) -> int:
    """Return a partition count large enough to use all cores."""
    return max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
