"""Stored daily sketches for estimating distinct buyer counts over any date range."""

from pyspark.sql import DataFrame

from ablens.operators.sketches import build_daily_user_sketches
from ablens.sources import folders


def store_daily_sketches(
    facts: DataFrame, path: str, keep_other_days: bool = False
) -> DataFrame:
    """Overwrite ``path`` with ``build_daily_user_sketches`` output, partitioned by day, and return all stored days.

    With ``keep_other_days``, only the partitions for days in ``facts`` are overwritten, so an incremental
    load processes only those days. Always pass the complete facts for each day.
    """
    daily_sketches = build_daily_user_sketches(facts).hint("rebalance", "order_date")
    if keep_other_days:
        return folders.overwrite_partitions(daily_sketches, path, "order_date")
    return folders.write_table(daily_sketches, path, "order_date", replace=True)
