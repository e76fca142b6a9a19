-- Consecutive successful fetches of one exact URL whose HTML differs.
WITH d AS (SELECT DISTINCT capture_id, url, fetched_at, html FROM captures WHERE status = 200 AND html IS NOT NULL),
w AS (
  SELECT url, capture_id, fetched_at, html,
         lag(capture_id) OVER o AS prev_capture_id, lag(fetched_at) OVER o AS prev_fetched_at,
         lag(html) OVER o AS prev_html
  FROM d WINDOW o AS (PARTITION BY url ORDER BY fetched_at, capture_id)
)
SELECT url, prev_capture_id, capture_id, prev_fetched_at::TIMESTAMP AS prev_fetched_at, fetched_at::TIMESTAMP AS fetched_at,
       (octet_length(encode(html)) - octet_length(encode(prev_html)))::BIGINT AS len_change
FROM w WHERE prev_capture_id IS NOT NULL AND html <> prev_html
