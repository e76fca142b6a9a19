-- One seed per category of each category template, and literal seeds.
WITH plain AS (SELECT * FROM start_templates WHERE first_page IS NULL AND last_page IS NULL),
c AS (
  SELECT site, template, unnest(categories) AS category FROM plain
  WHERE contains(template, '%s') AND categories IS NOT NULL
),
u AS (
  SELECT site, substr(template, 1, strpos(template, '%s') - 1) || category || substr(template, strpos(template, '%s') + 2) AS url, category
  FROM c WHERE category IS NOT NULL
  UNION ALL
  SELECT site, template AS url, NULL AS category FROM plain WHERE NOT contains(template, '%s')
)
SELECT site, url, min(category) AS category FROM u GROUP BY site, url
