-- Each rule with its validity and the reasons it cannot be evaluated.
WITH v AS (
  SELECT rule_id, list_filter([
    CASE WHEN type IS NULL OR type NOT IN ('min', 'count', 'mean', 'median') THEN 'unknown_type' END,
    CASE WHEN period IS NULL OR period < 1 THEN 'bad_period' END,
    CASE WHEN threshold IS NULL THEN 'null_threshold' END,
    CASE WHEN category IS NULL OR name IS NULL THEN 'null_scope' END
  ], lambda x: x IS NOT NULL) AS violations
  FROM alert_rules
)
SELECT rule_id, len(violations) = 0 AS valid, violations FROM v
