-- with: row_faults
SELECT raw_id, if(faults = '', 'duplicate_row_number', faults) AS rejection_reason
FROM row_faults
QUALIFY faults <> '' OR raw_id > min(raw_id) OVER (PARTITION BY source_row_number, faults)
