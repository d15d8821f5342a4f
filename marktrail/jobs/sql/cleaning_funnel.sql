-- Listings left after each cleaning step, per search and day, empty snapshots included.
WITH s AS (SELECT DISTINCT * FROM listing_snapshots),
l AS (
  SELECT search_date, search_id, search_terms, keywords, category, name,
         unnest(range(len(data)))::INTEGER AS position, unnest(data) AS x
  FROM s
),
f AS (
  SELECT search_date, search_id, x.price AS price,
         (x.condition IS NOT DISTINCT FROM 'new') AS f1,
         (x.condition IS NOT DISTINCT FROM 'new') AND NOT coalesce(len(list_filter(keywords, lambda k: regexp_matches(lower(x.title), k))) > 0, false) AS f2,
         (x.condition IS NOT DISTINCT FROM 'new') AND NOT coalesce(len(list_filter(keywords, lambda k: regexp_matches(lower(x.title), k))) > 0, false) AND NOT coalesce(x.shipping_free AND x.price < CAST(8000 AS DOUBLE), false) AS f3,
         (x.condition IS NOT DISTINCT FROM 'new') AND NOT coalesce(len(list_filter(keywords, lambda k: regexp_matches(lower(x.title), k))) > 0, false) AND NOT coalesce(x.shipping_free AND x.price < CAST(8000 AS DOUBLE), false) AND NOT coalesce(x.installments_rate = CAST(0 AS DOUBLE), false) AS f4
  FROM l
),
b AS (
  SELECT search_date, search_id, median(price) AS m, stddev_samp(price) AS sd
  FROM f WHERE f4 GROUP BY search_date, search_id
),
c AS (
  SELECT f.search_date, f.search_id, count(*) AS raw,
         count(*) FILTER (WHERE f1) AS after_f1, count(*) FILTER (WHERE f2) AS after_f2,
         count(*) FILTER (WHERE f3) AS after_f3, count(*) FILTER (WHERE f4) AS after_f4,
         count(*) FILTER (WHERE f4 AND NOT coalesce(abs(price - b.m) > 2 * b.sd * (1 + 1e-9), false)) AS after_f5
  FROM f LEFT JOIN b USING (search_date, search_id)
  GROUP BY f.search_date, f.search_id
)
SELECT k.search_date, k.search_id,
       coalesce(raw, 0) AS raw, coalesce(after_f1, 0) AS after_f1, coalesce(after_f2, 0) AS after_f2,
       coalesce(after_f3, 0) AS after_f3, coalesce(after_f4, 0) AS after_f4, coalesce(after_f5, 0) AS after_f5
FROM (SELECT DISTINCT search_date, search_id FROM listing_snapshots) k
LEFT JOIN c USING (search_date, search_id)
