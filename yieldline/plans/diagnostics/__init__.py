"""Yield loss diagnostics: low-yield segments, gaps between lines, and changes over time."""
