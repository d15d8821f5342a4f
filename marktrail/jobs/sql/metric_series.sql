-- Stored statistics as one row per product, day and metric.
SELECT search_date, product_category, product_name, 'min' AS metric, CAST(min AS DOUBLE) AS value FROM price_analysis
UNION ALL SELECT search_date, product_category, product_name, 'count', CAST(count AS DOUBLE) FROM price_analysis
UNION ALL SELECT search_date, product_category, product_name, 'mean', CAST(mean AS DOUBLE) FROM price_analysis
UNION ALL SELECT search_date, product_category, product_name, 'median', CAST(median AS DOUBLE) FROM price_analysis
