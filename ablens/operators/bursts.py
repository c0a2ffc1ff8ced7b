"""Order sessionization and burst detection, e.g. for a meal split into two orders to reuse a coupon.

A session is a sequence of a customer's records, each at most ``gap_minutes`` after the previous one.
Records in the same time slot of that length always share a session, so sessionization runs on slots.
This bounds each customer's window partition by the time range, even for a continuously active account.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    make_dt_interval,
    sequence,
    struct,
    when,
)

from ablens.functions.times import time_slot
from ablens.plans.joins import lookup_join
from ablens.plans.pruning import build_prefilter
from ablens.plans.scratch import store

BURST_GAP_MINUTES = 30

_SESSION_KEY = ("customer_id", "started_at")


def find_order_bursts(
    orders: DataFrame, gap_minutes: int = BURST_GAP_MINUTES
) -> DataFrame:
    """Return the sessions from ``sessionize_orders`` with two or more distinct orders."""
    return sessionize_orders(orders, gap_minutes).filter("orders > 1")


def sessionize_orders(
    orders: DataFrame, gap_minutes: int = BURST_GAP_MINUTES
) -> DataFrame:
    """Return ``customer_id, started_at, ended_at, orders`` per session, counting distinct orders."""
    records = _with_time_slot(orders, gap_minutes)
    slots = _with_session_start(_aggregate_slot_spans(records), gap_minutes)
    slots = store(
        slots.withColumn(
            "records", F.sum("records").over(Window.partitionBy(*_SESSION_KEY))
        ),
        "slots",
    )
    multi_record_sessions = (
        lookup_join(
            records,
            slots.filter("records > 1").select(*_SESSION_KEY, "slot"),
            ["customer_id", "slot"],
        )
        .groupBy(*_SESSION_KEY)
        .agg(
            F.max("ordered_at").alias("ended_at"),
            count_distinct("order_id").alias("orders"),
        )
    )
    return multi_record_sessions.union(
        slots.filter("records = 1").select(*_SESSION_KEY, "last_at", "records")
    )


def update_sessions(
    sessions: DataFrame,
    existing: DataFrame,
    incoming: DataFrame,
    gap_minutes: int = BURST_GAP_MINUTES,
) -> DataFrame:
    """Return the ``sessionize_orders`` rows changed by the ``incoming`` records.

    A row with 0 orders is a tombstone for a session key that no longer exists.

    ``sessions`` holds the sessions of the ``existing`` records and must cover the incoming customers.
    When sessions merge, the largest one's count is reused and only the others' order ids are checked
    against it, so appending to a long-running session does not require a full recount.
    """
    existing = _with_time_slot(existing, gap_minutes)
    incoming = _with_time_slot(incoming, gap_minutes)
    existing_spans = sessions.selectExpr(
        "customer_id", "started_at AS first_at", "ended_at AS last_at", "orders"
    )
    incoming_spans = _aggregate_slot_spans(incoming).selectExpr(
        "customer_id", "first_at", "last_at", "0L AS orders"
    )
    session_window = Window.partitionBy(*_SESSION_KEY)
    spans = _with_session_start(
        existing_spans.union(incoming_spans), gap_minutes
    ).withColumns(
        {
            "ended_at": F.max("last_at").over(session_window),
            "largest": F.max(struct("orders", "first_at", "last_at")).over(
                session_window
            ),
            "is_touched": F.min("orders").over(session_window) == 0,
        }
    )
    spans = store(spans.filter("is_touched"), "pieces")

    slots = spans.filter("orders = 0 OR first_at != largest.first_at").withColumn(
        "slot",
        explode(
            sequence(
                time_slot("first_at", gap_minutes), time_slot("last_at", gap_minutes)
            )
        ),
    )
    slots = store(
        slots.select(*_SESSION_KEY, "ended_at", "largest", "slot").distinct(), "slots"
    )
    records = incoming.union(
        existing.transform(build_prefilter(slots.select("customer_id", "slot")))
    )
    order_ids = store(
        lookup_join(records, slots, ["customer_id", "slot"])
        .drop("slot", "ordered_at")
        .distinct(),
        "ids",
    )

    existing_matches = existing.transform(
        build_prefilter(order_ids.select("customer_id", "order_id"))
    )
    is_counted = col("ordered_at").between(
        col("largest.first_at"), col("largest.last_at")
    )
    merged_sessions = (
        order_ids.join(existing_matches, ["customer_id", "order_id"], "left")
        .groupBy(*order_ids.columns)
        .agg(count_if(is_counted).alias("sightings"))
        .groupBy(*_SESSION_KEY, "ended_at")
        .agg(
            (F.max("largest.orders") + count_if(col("sightings") == 0)).alias("orders")
        )
    )
    superseded_sessions = spans.filter("orders > 0 AND first_at != started_at")
    return merged_sessions.union(
        superseded_sessions.selectExpr("customer_id", "first_at", "last_at", "0L")
    )


def _with_time_slot(orders: DataFrame, gap_minutes: int) -> DataFrame:
    records = orders.select("customer_id", "order_id", "ordered_at").dropna()
    return records.withColumn("slot", time_slot("ordered_at", gap_minutes))


def _aggregate_slot_spans(records: DataFrame) -> DataFrame:
    return records.groupBy("customer_id", "slot").agg(
        F.min("ordered_at").alias("first_at"),
        F.max("ordered_at").alias("last_at"),
        count("*").alias("records"),
    )


def _with_session_start(spans: DataFrame, gap_minutes: int) -> DataFrame:
    """Add ``started_at``, the start of the session containing each ``first_at`` to ``last_at`` span."""
    customer_window = Window.partitionBy("customer_id").orderBy("first_at")
    previous_end = F.max("last_at").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = col("first_at") <= previous_end + make_dt_interval(
        mins=lit(gap_minutes)
    )
    marked_spans = spans.withColumn(
        "started_at", when(is_same_session, None).otherwise(col("first_at"))
    )
    return marked_spans.withColumn(
        "started_at", F.max("started_at").over(customer_window)
    )
