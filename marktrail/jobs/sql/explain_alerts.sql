-- Price alerts over the archived listings, with the part that offers present on both days explain.
WITH s AS (SELECT DISTINCT * FROM listing_snapshots),
l AS (SELECT search_date, search_id, search_terms, keywords, category, name, unnest(data) AS x FROM s),
k AS (SELECT * FROM l WHERE (x.condition IS NOT DISTINCT FROM 'new') AND NOT coalesce(len(list_filter(keywords, lambda k: regexp_matches(lower(x.title), k))) > 0, false) AND NOT coalesce(x.shipping_free AND x.price < CAST(8000 AS DOUBLE), false) AND NOT coalesce(x.installments_rate = CAST(0 AS DOUBLE), false)),
b AS (
  SELECT search_date, search_id, median(x.price) AS median, stddev_samp(x.price) AS stddev
  FROM k GROUP BY search_date, search_id
),
stored AS MATERIALIZED (
  SELECT k.category AS c, k.name AS p, k.search_date AS d, k.x.id AS id, k.x.price AS price
  FROM k JOIN b USING (search_date, search_id)
  WHERE NOT coalesce(abs(k.x.price - b.median) > 2 * b.stddev * (1 + 1e-9), false)
    AND k.x.price IS NOT NULL AND length(k.x.id) <= 50 AND length(k.x.title) <= 256 AND length(k.x.seller_id) <= 50
    AND length(k.search_terms) <= 256 AND length(k.category) <= 50 AND length(k.name) <= 100
),
stats AS (
  SELECT c, p, d, unnest([struct_pack(type := 'min', v := min(price)), struct_pack(type := 'mean', v := avg(price)), struct_pack(type := 'median', v := CAST(median(price) AS DOUBLE))]) AS m
  FROM stored GROUP BY c, p, d
),
scored AS (
  SELECT t.d, r.rule_id, t.c, t.p, r.type, r.period, r.threshold, t.m.v AS new_value, avg(h.m.v) AS old_value
  FROM stats t
  JOIN alert_rules r ON r.type = t.m.type AND r.period >= 1 AND r.threshold IS NOT NULL
    AND (r.category = 'all' OR r.category = t.c) AND (r.name = 'all' OR r.name = t.p)
  JOIN stats h ON h.c = t.c AND h.p = t.p AND h.m.type = r.type AND h.d BETWEEN t.d - r.period AND t.d
  GROUP BY ALL
),
raised AS MATERIALIZED (
  SELECT * FROM scored WHERE new_value <> 0 AND abs(old_value - new_value) / new_value > threshold
     OR new_value = 0 AND old_value <> 0
),
spans AS MATERIALIZED (
  SELECT DISTINCT a.c, a.p, a.d, h.d AS base FROM raised a JOIN stats h ON h.c = a.c AND h.p = a.p AND h.d BETWEEN a.d - a.period AND a.d
),
present AS (SELECT DISTINCT c, p, d, id FROM stored),
now AS (
  SELECT n.c, n.p, n.d, n.base, min(x.price) AS mn, avg(x.price) AS av, CAST(median(x.price) AS DOUBLE) AS md
  FROM spans n JOIN stored x ON x.c = n.c AND x.p = n.p AND x.d = n.d
  JOIN present y ON y.c = n.c AND y.p = n.p AND y.d = n.base AND y.id = x.id
  GROUP BY ALL
),
past AS (
  SELECT n.c, n.p, n.d, n.base, min(x.price) AS mn, avg(x.price) AS av, CAST(median(x.price) AS DOUBLE) AS md
  FROM spans n JOIN stored x ON x.c = n.c AND x.p = n.p AND x.d = n.base
  JOIN present y ON y.c = n.c AND y.p = n.p AND y.d = n.d AND y.id = x.id
  GROUP BY ALL
),
parts AS (
  SELECT a.d, a.rule_id, a.c, a.p, a.type, a.period, a.new_value, a.old_value,
         avg(coalesce(CASE a.type WHEN 'min' THEN now.mn - past.mn WHEN 'mean' THEN now.av - past.av ELSE now.md - past.md END, 0)) AS price_part
  FROM raised a
  JOIN spans n ON n.c = a.c AND n.p = a.p AND n.d = a.d AND n.base >= a.d - a.period
  LEFT JOIN now ON now.c = n.c AND now.p = n.p AND now.d = n.d AND now.base = n.base
  LEFT JOIN past ON past.c = n.c AND past.p = n.p AND past.d = n.d AND past.base = n.base
  GROUP BY ALL
)
SELECT d AS search_date, rule_id, c AS product_category, p AS product_name, type AS alert_type, period AS alert_period,
       new_value, old_value, round(price_part, 6) AS price_part, round(new_value - old_value - price_part, 6) AS mix_part
FROM parts
