"""Fitted models: failure risk, failure modes, cycle times, lot clusters, forecasts and rules.

Where rows with identical features can be aggregated, models train on weighted counts to avoid
rescanning the test results on each iteration. Predictive models use only tests before a cutoff
for training.
"""
