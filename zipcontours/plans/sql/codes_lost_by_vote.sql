WITH {assignment}, voted AS (
  SELECT DISTINCT code_insee FROM assigned WHERE method IS NULL OR method = 'vote'
), cands AS (
  SELECT DISTINCT ltrim(code_commune_insee, '0') AS key, code_postal FROM postal_directory WHERE code_postal IS NOT NULL
), won AS (
  SELECT DISTINCT code_postal FROM assigned WHERE code_postal IS NOT NULL
), addr AS (
  SELECT ltrim(code_insee, '0') AS key, code_postal, COUNT(*) AS n FROM addresses
  WHERE code_postal IS NOT NULL GROUP BY 1, 2
)
SELECT v.code_insee, c.code_postal, COALESCE(a.n, 0) AS n_addresses
FROM voted v JOIN cands c ON c.key = ltrim(v.code_insee, '0')
LEFT JOIN addr a ON a.key = c.key AND a.code_postal = c.code_postal
WHERE c.code_postal NOT IN (SELECT code_postal FROM won)
