WITH located_points AS (
  SELECT row_number() OVER () AS pid, id, code_postal, lon, lat
  FROM addresses WHERE lon IS NOT NULL AND lat IS NOT NULL
), {point_in_zone}
SELECT z.code_iris, p.id, p.code_postal
FROM point_zone pz JOIN located_points p ON p.pid = pz.pid
JOIN census_zones z ON z.code_iris = pz.code_iris
