"""Column expressions for monetary amounts and ratios.

Amounts are summed as integer cents. Integer sums are exact and do not depend on the order in which
partitions are merged, so totals are deterministic and safe to compare for equality.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, try_divide


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing an existing Column through unchanged."""
    return col(value) if isinstance(value, str) else value


def to_cents(amount: Column | str = "amount") -> Column:
    """Convert an amount to integer cents. NaN and infinite values become null."""
    return rint(as_column(amount) * 100).try_cast("long")


def from_cents(cents: Column | str = "cents") -> Column:
    """Convert cents to currency units."""
    return as_column(cents) / 100


def order_totals() -> list[Column]:
    """Return the three base order aggregates from which all monetary metrics are derived.

    ``orders`` counts rows with an order id, ``amounts`` counts rows with an amount, and ``cents``
    sums the amounts (null if there are none). All three can be rolled up with ``summed_totals``.
    """
    cents = to_cents()
    return [
        F.count("order_id").alias("orders"),
        F.count(cents).alias("amounts"),
        F.sum(cents).alias("cents"),
    ]


def summed_totals() -> list[Column]:
    """Return aggregates that roll ``order_totals`` up to a coarser grain."""
    return [F.sum(name).alias(name) for name in ("orders", "amounts", "cents")]


def aggregate_totals(df: DataFrame) -> list[Column]:
    """Return ``order_totals`` for order-level rows, or ``summed_totals`` for pre-aggregated rows."""
    return order_totals() if "amount" in df.columns else summed_totals()


def revenue() -> Column:
    """Compute revenue from ``order_totals``."""
    return from_cents().alias("revenue")


def avg_amount() -> Column:
    """Compute the mean of the non-null amounts from ``order_totals``."""
    return try_divide(from_cents(), "amounts").alias("avg_amount")


def revenue_per_order() -> Column:
    """Compute revenue per order from ``order_totals``, rounded to the nearest cent.

    This differs from ``avg_amount`` when a row is missing its amount or order id.
    """
    return rounded_money("cents", "orders").alias("revenue_per_order")


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, digits: int = 2
) -> Column:
    """Divide two integers, rounding half away from zero. Return null for a zero denominator.

    Uses decimal division because floating point cannot represent ties such as 1.005 exactly.
    """
    decimal_ratio = try_divide(
        as_column(numerator).cast("decimal(19,0)"),
        as_column(denominator).cast("decimal(19,0)"),
    )
    return F.round(decimal_ratio, digits).cast("double")


def rounded_money(cents: Column | str, count: Column | str) -> Column:
    """Divide ``cents`` by ``count`` and return currency units, rounded to the nearest cent."""
    return from_cents(rounded_ratio(cents, count, digits=0))


def percentage(part: Column | str, total: Column | str, digits: int = 2) -> Column:
    """Return the count ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return rounded_ratio(as_column(part) * 100, total, digits)
