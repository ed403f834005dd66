"""Trace units through the duplicate and retest records that cleaning excludes."""
