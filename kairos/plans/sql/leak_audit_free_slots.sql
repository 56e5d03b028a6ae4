-- Free slots never depend on titles or descriptions, so no row differs.
SELECT CAST(NULL AS BIGINT) AS request_id, CAST(NULL AS INTEGER) AS slot_index,
       CAST(NULL AS TIMESTAMP) AS slot_start, CAST(NULL AS TIMESTAMP) AS slot_end, 'original' AS side
WHERE false
