-- Spellings that fold to the same canonical name.
WITH sp AS (
  SELECT user_name AS spelling FROM calendar_entries WHERE user_name IS NOT NULL
  UNION SELECT player1 FROM meeting_requests WHERE player1 IS NOT NULL
  UNION SELECT player2 FROM meeting_requests WHERE player2 IS NOT NULL
), c AS (
  SELECT spelling, lower(trim(nfc_normalize(spelling))) AS canonical FROM sp
), e AS (
  SELECT user_name AS spelling, count(*) AS entry_rows FROM calendar_entries GROUP BY user_name
), q AS (
  SELECT spelling, count(DISTINCT request_id) AS request_rows
  FROM (SELECT request_id, player1 AS spelling FROM meeting_requests
        UNION ALL SELECT request_id, player2 FROM meeting_requests)
  GROUP BY spelling
)
SELECT c.canonical, c.spelling, coalesce(e.entry_rows, 0) AS entry_rows, coalesce(q.request_rows, 0) AS request_rows
FROM c LEFT JOIN e USING (spelling) LEFT JOIN q USING (spelling)
WHERE c.canonical IN (SELECT canonical FROM c GROUP BY canonical HAVING count(*) >= 2)
