"""Significance tests and effect size estimates for two-arm experiments.

Every test runs at the customer level, because the customer is the unit of randomisation, not the order.
A statistic is null when the sample is too small for it to be defined.
"""
