-- Day text, epoch milliseconds and minute duration of each entry.
SELECT id,
       strftime(s, '%Y-%m-%d') AS start_day,
       epoch_ms(s) AS start_ms,
       epoch_ms(e) AS end_ms,
       CASE WHEN s IS NOT NULL AND e IS NOT NULL THEN CAST(trunc((epoch_us(e) - epoch_us(s)) / 60000000.0) AS BIGINT) END AS duration_min
FROM (SELECT id, CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(start_time AS TIMESTAMP) END AS s, CASE WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(end_time AS TIMESTAMP) END AS e FROM calendar_entries)
