-- Listings whose lower-cased title matches none of the snapshot's keywords.
WITH s AS (SELECT DISTINCT * FROM listing_snapshots),
l AS (
  SELECT search_date, search_id, search_terms, keywords, category, name,
         unnest(range(len(data)))::INTEGER AS position, unnest(data) AS x
  FROM s
)
SELECT search_date, search_id, position, x.id AS id FROM l WHERE NOT coalesce(len(list_filter(keywords, lambda k: regexp_matches(lower(x.title), k))) > 0, false)
