-- Captures logged more than an hour after their fetch, and whether an earlier id overtook them.
WITH d AS (SELECT DISTINCT capture_id, url, fetched_at, ingested_at FROM captures),
w AS (
  SELECT *, max(fetched_at) OVER (ORDER BY capture_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max,
         ((epoch_us(ingested_at) - epoch_us(fetched_at)) // 1000000)::BIGINT AS delay_s
  FROM d
)
SELECT capture_id, url, fetched_at::TIMESTAMP AS fetched_at, ingested_at::TIMESTAMP AS ingested_at, delay_s, coalesce(prior_max > fetched_at, false) AS out_of_order
FROM w WHERE delay_s > 3600
