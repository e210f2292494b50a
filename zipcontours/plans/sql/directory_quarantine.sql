WITH parsed AS (
  SELECT *, string_split(geopoint, ',') AS parts FROM postal_directory
), checked AS (
  SELECT *, list_filter([
      CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'no_point' END,
      CASE WHEN code_postal IS NOT NULL AND NOT regexp_full_match(code_postal, '[0-9]{5}') THEN 'bad_code' END,
      CASE WHEN code_commune_insee IS NULL OR length(code_commune_insee) < 5 THEN 'short_key' END,
      CASE WHEN geopoint IS NOT NULL AND NOT COALESCE(
          len(parts) = 2 AND TRY_CAST(trim(parts[1]) AS DOUBLE) = latitude
          AND TRY_CAST(trim(parts[2]) AS DOUBLE) = longitude, FALSE) THEN 'point_mismatch' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM parsed
)
SELECT code_commune_insee, code_postal, reasons FROM checked WHERE len(reasons) > 0
