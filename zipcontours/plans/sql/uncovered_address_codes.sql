WITH {assignment}
SELECT a.code_postal, COUNT(*) AS n_rows,
       COUNT(CASE WHEN a.lon IS NOT NULL AND a.lat IS NOT NULL THEN 1 END) AS n_points,
       a.code_postal IN (SELECT code_postal FROM postal_directory WHERE code_postal IS NOT NULL) AS in_directory
FROM addresses a
WHERE a.code_postal IS NOT NULL
  AND a.code_postal NOT IN (SELECT code_postal FROM assigned WHERE code_postal IS NOT NULL)
GROUP BY a.code_postal
