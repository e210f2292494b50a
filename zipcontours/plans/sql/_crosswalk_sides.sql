addr AS (
  SELECT ltrim(code_insee, '0') AS code_insee, code_postal, COUNT(*) AS n_addresses
  FROM addresses WHERE code_postal IS NOT NULL GROUP BY 1, 2
), dire AS (
  SELECT DISTINCT ltrim(code_commune_insee, '0') AS code_insee, code_postal
  FROM postal_directory WHERE code_postal IS NOT NULL
), both_sides AS (
  SELECT COALESCE(a.code_insee, d.code_insee) AS code_insee, COALESCE(a.code_postal, d.code_postal) AS code_postal,
         a.n_addresses, d.code_postal IS NOT NULL AS in_directory
  FROM addr a FULL OUTER JOIN dire d ON a.code_insee = d.code_insee AND a.code_postal = d.code_postal
)
