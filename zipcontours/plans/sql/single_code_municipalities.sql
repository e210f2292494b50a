WITH pairs AS (
  SELECT z.code_insee, d.code_postal
  FROM (SELECT DISTINCT code_insee FROM census_zones) z
  JOIN postal_directory d ON ltrim(z.code_insee, '0') = ltrim(d.code_commune_insee, '0')
), c AS (
  SELECT code_insee,
         CAST(COUNT(DISTINCT code_postal) + MAX(CASE WHEN code_postal IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS n_candidates,
         MIN(code_postal) AS only_code,
         MAX(CASE WHEN code_postal IS NULL THEN 1 ELSE 0 END) AS has_null
  FROM pairs GROUP BY code_insee
)
SELECT code_insee, n_candidates, CASE WHEN n_candidates = 1 AND has_null = 0 THEN only_code END AS code_postal
FROM c
