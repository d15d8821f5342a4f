-- Trailing averages of each statistic over 1, 3 and 7 days, missing days skipped.
SELECT d.search_date, d.product_category, d.product_name, p.period,
       CAST(count(*) AS INTEGER) AS days_used,
       avg(CAST(h.count AS DOUBLE)) AS count_avg, avg(h.mean) AS mean_avg,
       avg(h.median) AS median_avg, avg(h.min) AS min_avg
FROM price_analysis d
CROSS JOIN (VALUES (1), (3), (7)) p(period)
JOIN price_analysis h
  ON h.product_category = d.product_category AND h.product_name = d.product_name
 AND h.search_date BETWEEN d.search_date - p.period AND d.search_date
GROUP BY d.search_date, d.product_category, d.product_name, p.period
