checked AS (
  SELECT *, list_filter([
      CASE WHEN lon IS NULL OR lat IS NULL THEN 'no_point' END,
      CASE WHEN lon = 0 AND lat = 0 THEN 'zero_point' END,
      CASE WHEN code_postal IS NULL THEN 'no_code' END,
      CASE WHEN code_postal IS NOT NULL AND NOT regexp_full_match(code_postal, '[0-9]{5}') THEN 'bad_code' END,
      CASE WHEN code_insee IS NULL OR NOT regexp_full_match(code_insee, '([0-9]{5}|2[AB][0-9]{3})') THEN 'bad_insee' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM addresses
)
