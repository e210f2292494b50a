WITH {clusters}, covered AS (
  SELECT code_postal FROM assigned WHERE code_postal IS NOT NULL
  UNION SELECT code_postal FROM clustered WHERE cid IS NOT NULL
)
SELECT code_postal,
       AVG(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN longitude END) AS lon,
       AVG(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN latitude END) AS lat,
       COUNT(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN 1 END) AS n_points
FROM postal_directory
WHERE code_postal IS NOT NULL AND code_postal NOT IN (SELECT code_postal FROM covered)
GROUP BY code_postal
