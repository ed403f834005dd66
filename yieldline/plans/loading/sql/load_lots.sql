WITH sound AS (
    SELECT DISTINCT upper(trim(s.lot_code, ' ')) AS lot_code,
           line_id, product_id, planned_start_date
    FROM staged_lots AS s, production_lines, products
    WHERE upper(trim(s.line_code, ' ')) = production_lines.line_code
      AND upper(trim(s.product_code, ' ')) = products.product_code
      AND length(trim(s.lot_code, ' ')) BETWEEN 1 AND 40
      AND planned_start_date IS NOT NULL
)
SELECT lot_code, row_number() OVER (ORDER BY lot_code) AS lot_id, * EXCLUDE (lot_code)
FROM (SELECT * FROM sound QUALIFY count(*) OVER (PARTITION BY lot_code) = 1)
