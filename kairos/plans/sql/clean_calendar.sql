-- One row per event: the usable row with the lowest id among those that say the same.
WITH cal AS (
  SELECT id, user_id, user_name, name, description,
         CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN TRY_CAST(start_time AS TIMESTAMP) END AS a,
         CASE WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN TRY_CAST(end_time AS TIMESTAMP) END AS b
  FROM calendar_entries
), usable AS (
  SELECT * REPLACE (lower(regexp_replace(nfc_normalize(user_name), '^\s+|\s+$', '', 'g')) AS user_name)
  FROM cal WHERE user_name IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL
)
SELECT id, user_id, user_name, name, description, a AS start_time, b AS end_time
FROM usable QUALIFY row_number() OVER (PARTITION BY user_name, name, description, a, b ORDER BY id) = 1
