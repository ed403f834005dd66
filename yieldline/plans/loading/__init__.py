"""Load delivered CSV files into the warehouse: staging, cleaning, quarantine and upserts."""
