SELECT DISTINCT unnest(['product', 'plant']) AS slicer, unnest([product_code, plant_code]) AS code
FROM test_results
JOIN production_lines USING (line_id) JOIN plants USING (plant_id) JOIN products USING (product_id)
