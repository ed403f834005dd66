SELECT lot_code, count(*) AS tested_units,
       count(*) FILTER (t.line_id <> lot.line_id) AS other_line_units,
       count(*) FILTER (t.product_id <> lot.product_id) AS other_product_units,
       count(*) FILTER (tested_at < planned_start_date) AS early_units
FROM test_results AS t JOIN production_lots AS lot USING (lot_id)
GROUP BY lot_code
HAVING other_line_units + other_product_units + early_units > 0
