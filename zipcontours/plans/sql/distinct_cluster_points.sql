WITH {assignment}
SELECT a.code_postal, a.lon, a.lat, m.reg, COUNT(*) AS n_pairs
FROM addresses a JOIN municipalities m ON m.com = a.code_insee
WHERE a.lon IS NOT NULL AND a.lat IS NOT NULL AND a.code_postal IS NOT NULL
  AND a.code_postal NOT IN (SELECT code_postal FROM assigned WHERE code_postal IS NOT NULL)
GROUP BY a.code_postal, a.lon, a.lat, m.reg
