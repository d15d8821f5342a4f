-- Median and sample deviation of prices per search and day after the four row filters.
WITH s AS (SELECT DISTINCT * FROM listing_snapshots),
l AS (
  SELECT search_date, search_id, search_terms, keywords, category, name,
         unnest(range(len(data)))::INTEGER AS position, unnest(data) AS x
  FROM s
),
k AS (SELECT * FROM l WHERE (x.condition IS NOT DISTINCT FROM 'new') AND NOT coalesce(len(list_filter(keywords, lambda k: regexp_matches(lower(x.title), k))) > 0, false) AND NOT coalesce(x.shipping_free AND x.price < CAST(8000 AS DOUBLE), false) AND NOT coalesce(x.installments_rate = CAST(0 AS DOUBLE), false)),
b AS (
  SELECT search_date, search_id, count(*) AS n, median(x.price) AS median, stddev_samp(x.price) AS stddev
  FROM k GROUP BY search_date, search_id
)
SELECT search_date, search_id, n, CAST(median AS DOUBLE) AS median, stddev FROM b
