WITH {assignment}, zone_code AS (
  SELECT code_iris, ANY_VALUE(code_postal) AS zone_code FROM assigned WHERE code_postal IS NOT NULL GROUP BY code_iris
)
SELECT p.id, p.code_postal, pz.code_iris, z.zone_code
FROM point_zone pz JOIN located_points p ON p.pid = pz.pid
JOIN zone_code z ON z.code_iris = pz.code_iris
WHERE p.code_postal IS NULL OR p.code_postal <> z.zone_code
