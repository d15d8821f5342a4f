-- Known listings whose title words include every word of a saved search.
WITH cat AS (
  SELECT DISTINCT id, title FROM (
    SELECT l.id, l.title FROM (SELECT unnest(data) AS l FROM listing_snapshots)
    UNION ALL
    SELECT r.id, r.title FROM (SELECT unnest(results) AS r FROM search_pages)
  ) WHERE title IS NOT NULL
),
ct AS (SELECT id, title, list_filter(regexp_split_to_array(lower(title), '[^\p{L}\p{N}]+'), lambda x: length(x) > 0) AS w FROM cat),
wt AS (SELECT search_id, list_filter(regexp_split_to_array(lower(search_terms), '[^\p{L}\p{N}]+'), lambda x: length(x) > 0) AS t FROM watchlist)
SELECT DISTINCT wt.search_id, ct.id, ct.title FROM wt JOIN ct ON len(wt.t) > 0 AND list_has_all(ct.w, wt.t)
