"""Dashboard datasets: measures at any grain, precomputed pages, the calendar and the extract."""
