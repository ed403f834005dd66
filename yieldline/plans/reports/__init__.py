"""The standard reports: test detail, yields, failure Pareto, trends and the SQL views."""
