-- with: load_lots
SELECT lot_code,
       coalesce(kept.lot_id,
                coalesce(max(kept.lot_id) OVER (), 0)
                + row_number() OVER (PARTITION BY kept.lot_id ORDER BY lot_code)) AS lot_id,
       coalesce(loaded.line_id, kept.line_id) AS line_id,
       coalesce(loaded.product_id, kept.product_id) AS product_id,
       coalesce(loaded.planned_start_date, kept.planned_start_date) AS planned_start_date,
       CASE WHEN kept.lot_id IS NULL THEN 'inserted'
            WHEN loaded.line_id <> kept.line_id OR loaded.product_id <> kept.product_id
              OR loaded.planned_start_date <> kept.planned_start_date THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM production_lots AS kept FULL JOIN load_lots AS loaded USING (lot_code)
