-- One seed per page number of each numbered template.
WITH t AS (
  SELECT site, template, unnest(range(first_page, last_page + 1)) AS page_no
  FROM start_templates
  WHERE contains(template, '%s') AND first_page IS NOT NULL AND last_page IS NOT NULL AND first_page <= last_page
),
u AS (
  SELECT site, substr(template, 1, strpos(template, '%s') - 1) || page_no::VARCHAR || substr(template, strpos(template, '%s') + 2) AS url, page_no
  FROM t
)
SELECT site, url, min(page_no)::INTEGER AS page_no FROM u GROUP BY site, url
