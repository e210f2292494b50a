{zone_tallies}, candidates AS (
  SELECT ltrim(code_commune_insee, '0') AS key,
         COUNT(DISTINCT code_postal) + MAX(CASE WHEN code_postal IS NULL THEN 1 ELSE 0 END) AS n_candidates,
         MIN(code_postal) AS only_code, MAX(CASE WHEN code_postal IS NULL THEN 1 ELSE 0 END) AS has_null
  FROM postal_directory GROUP BY 1
), rule AS (
  SELECT key, only_code AS rule_code FROM candidates WHERE n_candidates = 1 AND has_null = 0
), vote AS (
  SELECT code_iris, code_postal AS vote_code FROM ranked WHERE rk = 1
), assigned AS (
  SELECT z.code_iris, z.code_insee, COALESCE(r.rule_code, v.vote_code) AS code_postal,
         CASE WHEN r.rule_code IS NOT NULL THEN 'rule' WHEN v.vote_code IS NOT NULL THEN 'vote' END AS method
  FROM census_zones z
  LEFT JOIN rule r ON r.key = ltrim(z.code_insee, '0')
  LEFT JOIN vote v ON v.code_iris = z.code_iris
)
