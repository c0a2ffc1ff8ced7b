"""Descriptive analyses, implemented as DataFrame transformations.

Order-level operators take ``facts``. Customer-level operators take ``orders`` and ``members``
separately, or the output of ``aggregate_buyer_totals``. Aggregating by customer before the join avoids
skew: even a guest account with a third of all rows shuffles only one row per task.
"""
