"""A/B experiment analysis over order data, as PySpark jobs.

The library is built around three tables:

orders
    One row per order record: ``order_id, customer_id, merchant_id, ordered_at, amount, platform,
    district, city`` (see ``operators.orders.standardize_orders``).
members
    One row per assigned customer and arm: ``customer_id, arm`` (see ``operators.cohorts.get_arm_members``).
facts
    Orders tagged with their customer's arm (see ``operators.cohorts.attach_arm``).
"""

__version__ = "0.1.0"
