"""Domain-independent distributed operators.

Each one tolerates data skew, where a single key holds a large share of the rows.
"""
