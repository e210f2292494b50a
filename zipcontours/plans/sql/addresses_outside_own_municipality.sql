WITH located_points AS (
  SELECT row_number() OVER () AS pid, id, code_insee, lon, lat
  FROM addresses WHERE lon IS NOT NULL AND lat IS NOT NULL
), {point_in_zone}, per_point AS (
  SELECT p.pid, BOOL_OR(pz.zone_insee = p.code_insee) AS own, MIN(pz.zone_insee) AS found_code_insee
  FROM located_points p JOIN point_zone pz ON pz.pid = p.pid GROUP BY p.pid
)
SELECT p.id, p.code_insee, p.lon, p.lat, pp.found_code_insee
FROM located_points p LEFT JOIN per_point pp ON pp.pid = p.pid
WHERE NOT COALESCE(pp.own, FALSE)
