-- with: yield_daily
SELECT * FROM yield_daily
