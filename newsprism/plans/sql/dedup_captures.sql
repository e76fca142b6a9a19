-- One row per distinct capture_id; copies are identical rows.
SELECT DISTINCT capture_id, url, fetched_at::TIMESTAMP AS fetched_at, ingested_at::TIMESTAMP AS ingested_at,
       status, content_type, html
FROM captures
