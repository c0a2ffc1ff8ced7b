"""Basket metrics computed from order line items."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, count_if, lit

from ablens.functions.measures import percentage, rounded_money, rounded_ratio, to_cents
from ablens.operators.cohorts import attach_arm


def compute_basket_kpis(
    orders: DataFrame, members: DataFrame, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Compute basket size and item price metrics per ``by`` group and arm.

    Shows whether a change in order value comes from more items or more expensive ones. Only line items
    with a price and a positive quantity are counted, and baskets without any are excluded. Each basket
    is reduced to two totals within its row, so the array is neither exploded nor carried through the join.

    Returns ``by, arm, baskets, items_per_basket, price_per_item, single_item_pct``.
    """
    valid_items = F.filter(
        "basket",
        lambda item: (item.quantity > 0) & to_cents(item.unit_price).isNotNull(),
    )
    zero = lit(0).cast("long")
    basket_totals = orders.withColumn("entries", valid_items).withColumns(
        {
            "items": aggregate("entries", zero, lambda acc, item: acc + item.quantity),
            "cents": aggregate(
                "entries",
                zero,
                lambda acc, item: acc + item.quantity * to_cents(item.unit_price),
            ),
        }
    )
    basket_count = count_if(col("items") > 0)
    return (
        attach_arm(basket_totals, members)
        .groupBy(*by, "arm")
        .agg(
            basket_count.alias("baskets"),
            rounded_ratio(F.sum("items"), basket_count).alias("items_per_basket"),
            rounded_money(F.sum("cents"), F.sum("items")).alias("price_per_item"),
            percentage(count_if(col("items") == 1), basket_count).alias(
                "single_item_pct"
            ),
        )
        .filter("baskets > 0")
    )
