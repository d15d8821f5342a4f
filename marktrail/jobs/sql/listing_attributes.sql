-- Each fetched result's attributes as a map, the last entry of a repeated id winning.
WITH p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY search_date, search_id, page_offset ORDER BY fetched_at,
      (site_id IS NULL)::INT + (query IS NULL)::INT + (paging IS NULL)::INT + (results IS NULL)::INT,
      coalesce(len(results), 0) DESC) AS rn
    FROM search_pages WHERE status = 200
  ) WHERE rn = 1
),
f AS (
  SELECT search_date, search_id, page_offset, unnest(range(len(results)))::INTEGER AS position, unnest(results) AS r
  FROM p
),
a AS (
  SELECT *, list_filter(coalesce(r.attributes, []), lambda e: e.id IS NOT NULL) AS named FROM f
)
SELECT search_date, search_id, page_offset, position, r.id AS id,
       map_from_entries(list_transform(
         list_filter(named, lambda e, i: NOT list_contains(list_transform(named[i + 1:], lambda b: b.id), e.id)),
         lambda e: {'key': e.id, 'value': e.value_name})) AS attributes
FROM a
