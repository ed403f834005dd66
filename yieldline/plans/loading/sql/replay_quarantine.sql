-- with: row_faults, load_lots
SELECT raw_id, serial_number, lot_code, tested_at, outcome
FROM row_faults
WHERE faults = '' OR faults = 'unknown_lot' AND lot_code IN (SELECT lot_code FROM load_lots)
QUALIFY faults <> '' AND raw_id = min(raw_id) OVER (PARTITION BY source_row_number)
