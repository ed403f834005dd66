"""The loads, reports and analyses, one package per subject.

A package's modules work on DataFrames and the ``Model``. Its ``jobs`` module holds the entry
points, which take a session and a data folder. Its ``sql`` folder states results in plain SQL, for
the tests to compare with.
"""
