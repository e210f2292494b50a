located_points AS (
  SELECT row_number() OVER () AS pid, id, code_postal, lon, lat
  FROM addresses WHERE lon IS NOT NULL AND lat IS NOT NULL
), {point_in_zone}, tallies AS (
  SELECT pz.code_iris, p.code_postal, COUNT(*) AS n
  FROM point_zone pz JOIN located_points p ON p.pid = pz.pid
  GROUP BY pz.code_iris, p.code_postal
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY code_iris ORDER BY n DESC, code_postal IS NULL, code_postal) AS rk,
         SUM(n) OVER (PARTITION BY code_iris) AS total, MAX(n) OVER (PARTITION BY code_iris) AS top_n
  FROM tallies
)
