-- Chained price index per category over the offers seen on two successive days.
WITH s AS (SELECT DISTINCT * FROM listing_snapshots),
l AS (SELECT search_date, search_id, search_terms, keywords, category, name, unnest(data) AS x FROM s),
k AS (SELECT * FROM l WHERE (x.condition IS NOT DISTINCT FROM 'new') AND NOT coalesce(len(list_filter(keywords, lambda k: regexp_matches(lower(x.title), k))) > 0, false) AND NOT coalesce(x.shipping_free AND x.price < CAST(8000 AS DOUBLE), false) AND NOT coalesce(x.installments_rate = CAST(0 AS DOUBLE), false)),
b AS (
  SELECT search_date, search_id, median(x.price) AS median, stddev_samp(x.price) AS stddev
  FROM k GROUP BY search_date, search_id
),
offers AS (
  SELECT k.category, k.x.id AS id, k.search_date, min(k.x.price) AS price
  FROM k JOIN b USING (search_date, search_id)
  WHERE NOT coalesce(abs(k.x.price - b.median) > 2 * b.stddev * (1 + 1e-9), false)
    AND k.x.price > 0 AND length(k.x.id) <= 50 AND length(k.x.title) <= 256 AND length(k.x.seller_id) <= 50
    AND length(k.search_terms) <= 256 AND length(k.category) <= 50 AND length(k.name) <= 100
  GROUP BY ALL
),
days AS (
  SELECT category, search_date, lag(search_date) OVER (PARTITION BY category ORDER BY search_date) AS day_before
  FROM (SELECT DISTINCT category, search_date FROM offers)
),
changes AS (
  SELECT d.category, d.search_date, d.day_before, count(p.id) AS matched, avg(ln(o.price / p.price)) AS change
  FROM days d
  JOIN offers o ON o.category = d.category AND o.search_date = d.search_date
  LEFT JOIN offers p ON p.category = o.category AND p.id = o.id AND p.search_date = d.day_before
  GROUP BY ALL
)
SELECT category AS product_category, search_date, matched AS matched_offers,
       CASE WHEN day_before IS NOT NULL THEN exp(coalesce(change, 0)) END AS price_ratio,
       100 * exp(sum(coalesce(change, 0)) OVER (PARTITION BY category ORDER BY search_date)) AS price_index
FROM changes
