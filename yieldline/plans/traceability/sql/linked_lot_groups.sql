-- with: parse_results
WITH RECURSIVE sightings AS (
    SELECT *
    FROM (SELECT DISTINCT serial_number, lot_code
          FROM parse_results SEMI JOIN production_lots USING (lot_code) WHERE serial_number <> '')
    QUALIFY count(*) OVER (PARTITION BY serial_number) BETWEEN 2 AND 10
), reach (lot_code, other) AS (
    SELECT lot_code, lot_code FROM production_lots
    UNION
    SELECT reach.lot_code, far.lot_code
    FROM reach JOIN sightings AS near ON near.lot_code = other
    JOIN sightings AS far USING (serial_number)
)
SELECT lot_code, min(other) AS group_code, count(*) AS group_size FROM reach GROUP BY lot_code
