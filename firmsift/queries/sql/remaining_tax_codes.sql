SELECT mst, first_row_id, row_number() OVER (ORDER BY first_row_id) AS queue_no, (queue_no + 9) // 10 AS batch_no
FROM {{distinct_tax_codes}}
ANTI JOIN lookup_store USING (mst)
