"""Native Spark column expressions for parsing, exact ratios, dates and measures."""
