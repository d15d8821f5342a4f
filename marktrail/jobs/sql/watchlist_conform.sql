-- Saved searches flagged when they cannot feed the history.
WITH v AS (
  SELECT search_id, list_filter([
    CASE WHEN trim(search_terms, ' ') = '' THEN 'terms_blank' END,
    CASE WHEN length(search_terms) > 256 THEN 'terms_too_long' END,
    CASE WHEN length(category) > 50 THEN 'category_too_long' END,
    CASE WHEN length(name) > 100 THEN 'name_too_long' END,
    CASE WHEN keywords IS NULL THEN 'null_keywords' END
  ], lambda x: x IS NOT NULL) AS violations
  FROM watchlist
)
SELECT search_id, len(violations) = 0 AS valid, violations FROM v
