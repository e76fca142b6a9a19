-- Newest successful capture per exact URL, with the URL's number of distinct fetches.
WITH d AS (SELECT DISTINCT * FROM captures),
ok AS (
  SELECT url, capture_id, fetched_at, html,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, capture_id DESC) AS rn
  FROM d WHERE status = 200 AND html IS NOT NULL
),
n AS (SELECT url, count(DISTINCT capture_id) AS n_captures FROM d GROUP BY url)
SELECT ok.url, ok.capture_id, ok.fetched_at::TIMESTAMP AS fetched_at, ok.html, n.n_captures::BIGINT AS n_captures
FROM ok JOIN n USING (url) WHERE rn = 1
