-- with: parse_results
-- Parsed rows with their ids and every reason but a repeated row number.
SELECT p.*, lot_id, production_lines.line_id, products.product_id, station_id, failure_mode_id,
       concat_ws(',',
           if(serial_number IS NOT NULL AND raw_id > min(raw_id) OVER (PARTITION BY serial_number),
              'duplicate_serial', NULL),
           if(cycle_time_seconds > 0, NULL, 'invalid_cycle_time'),
           if(outcome IS NULL, 'invalid_outcome', NULL),
           if(shift_name IS NULL, 'invalid_shift', NULL),
           if(lower_spec_limit > upper_spec_limit, 'inverted_spec_limits', NULL),
           if(malformed, 'malformed_value', NULL),
           if(source_row_number IS NULL OR serial_number IS NULL OR tested_at IS NULL
              OR operator_code IS NULL, 'missing_required', NULL),
           if((outcome = 'FAIL') = (failure_mode_id IS NULL), 'outcome_mode_mismatch', NULL),
           if(production_lines.line_id IS NULL, 'unknown_line', NULL),
           if(lot_id IS NULL, 'unknown_lot', NULL),
           if(products.product_id IS NULL, 'unknown_product', NULL),
           if(station_id IS NULL, 'unknown_station', NULL),
           if(length(serial_number) > 30 OR length(operator_code) > 20, 'value_too_long', NULL)
       ) AS faults
FROM parse_results AS p
LEFT JOIN production_lots USING (lot_code)
LEFT JOIN production_lines USING (line_code)
LEFT JOIN products USING (product_code)
LEFT JOIN test_stations USING (station_code)
LEFT JOIN failure_modes USING (failure_code)
