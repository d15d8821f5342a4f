-- Valid rules paired with covered products that have statistics in the look-back of the latest day.
WITH d AS (SELECT max(search_date) AS day FROM price_analysis),
r AS (
  SELECT * FROM alert_rules
  WHERE type IN ('min', 'count', 'mean', 'median') AND period >= 1 AND threshold IS NOT NULL
)
SELECT r.rule_id, h.product_category, h.product_name, CAST(count(*) AS INTEGER) AS days_in_range,
       bool_or(h.search_date = d.day) AS has_today
FROM price_analysis h, d, r
WHERE (r.category = 'all' OR r.category = h.product_category)
  AND (r.name = 'all' OR r.name = h.product_name)
  AND h.search_date BETWEEN d.day - r.period AND d.day
GROUP BY r.rule_id, h.product_category, h.product_name
