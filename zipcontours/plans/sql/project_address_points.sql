WITH pairs AS (
  SELECT row_number() OVER () AS pk, a.id, a.code_insee, a.lon, a.lat, m.reg,
         COALESCE((SELECT r.srid FROM region_projections r
                   WHERE ltrim(r.region_code, '0') = ltrim(m.reg, '0') LIMIT 1), 2154) AS srid
  FROM addresses a JOIN municipalities m ON m.com = a.code_insee
  WHERE a.lon IS NOT NULL AND a.lat IS NOT NULL
), to_project AS (
  SELECT pk, lon, lat, srid FROM pairs
), {project_points}
SELECT p.id, p.code_insee, p.reg, p.srid, q.x, q.y FROM pairs p JOIN projected q USING (pk)
