WITH {assignment}, inside AS (
  SELECT code_iris, SUM(n) AS n_addresses FROM tallies GROUP BY code_iris
)
SELECT DISTINCT a.code_iris, a.code_insee,
       CASE WHEN COALESCE(i.n_addresses, 0) > 0 THEN 'null_won' ELSE 'no_address' END AS reason,
       COALESCE(i.n_addresses, 0) AS n_addresses,
       CAST(COALESCE(c.n_candidates, 0) AS INTEGER) AS n_candidates
FROM assigned a
LEFT JOIN inside i ON i.code_iris = a.code_iris
LEFT JOIN candidates c ON c.key = ltrim(a.code_insee, '0')
WHERE a.code_postal IS NULL
