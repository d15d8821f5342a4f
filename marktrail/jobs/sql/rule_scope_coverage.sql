-- Per rule, valid or not: products with a row on the latest day that the rule covers.
WITH d AS (SELECT max(search_date) AS day FROM price_analysis),
t AS (SELECT DISTINCT product_category, product_name FROM price_analysis, d WHERE search_date = d.day)
SELECT r.rule_id,
       coalesce(r.type IN ('min', 'count', 'mean', 'median') AND r.period >= 1
                AND r.threshold IS NOT NULL, false) AS valid,
       (SELECT count(*) FROM t
         WHERE (r.category = 'all' OR r.category = t.product_category)
           AND (r.name = 'all' OR r.name = t.product_name)) AS products_today
FROM alert_rules r
