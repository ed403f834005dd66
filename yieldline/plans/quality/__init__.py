"""Data quality: pre-load and post-load checks, feed monitoring and audits."""
