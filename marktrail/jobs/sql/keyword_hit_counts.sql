-- New-condition listings each distinct keyword of each search matches.
WITH s AS (SELECT DISTINCT * FROM listing_snapshots),
l AS (
  SELECT search_date, search_id, search_terms, keywords, category, name,
         unnest(range(len(data)))::INTEGER AS position, unnest(data) AS x
  FROM s
),
kws AS (SELECT DISTINCT search_id, unnest(keywords) AS keyword FROM s),
pairs AS (
  SELECT search_id, unnest(list_distinct(keywords)) AS keyword, x.title AS title
  FROM l WHERE x.condition IS NOT DISTINCT FROM 'new'
),
hits AS (
  SELECT search_id, keyword, count(*) FILTER (WHERE regexp_matches(lower(title), keyword)) AS hits
  FROM pairs WHERE keyword IS NOT NULL GROUP BY search_id, keyword
)
SELECT kws.search_id, kws.keyword, coalesce(hits.hits, 0) AS hits
FROM kws LEFT JOIN hits USING (search_id, keyword)
WHERE kws.keyword IS NOT NULL
