"""Structured Streaming versions of the loads and reports.

Test records arrive days or weeks late and none may be dropped, so no stream has a watermark. Counts
per period are kept in Spark's state store, bounded by the number of periods. State that grows with
the number of units, such as previously seen serial numbers, is kept in the output tables instead.
"""
