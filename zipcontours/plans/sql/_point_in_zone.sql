zone_once AS (
  SELECT code_iris, ANY_VALUE(code_insee) AS code_insee, ANY_VALUE(wkt) AS wkt
  FROM census_zones GROUP BY code_iris
), zone_rings AS (
  SELECT code_iris, code_insee, ring_no, ring
  FROM (
    SELECT code_iris, code_insee,
           unnest(string_split(regexp_replace(regexp_replace(wkt, '^[A-Z ]*\(+', ''), '\)+\s*$', ''),
                               ')')) AS ring_raw,
           generate_subscripts(string_split(regexp_replace(regexp_replace(wkt, '^[A-Z ]*\(+', ''), '\)+\s*$', ''),
                               ')'), 1) AS ring_no
    FROM zone_once
  ) s, LATERAL (SELECT regexp_replace(ring_raw, '^[\s,(]+', '') AS ring)
  WHERE length(ring) > 0
), zone_vertices AS (
  SELECT code_iris, code_insee, ring_no, v_no,
         CAST(split_part(trim(v), ' ', 1) AS DOUBLE) AS vx,
         CAST(split_part(trim(v), ' ', 2) AS DOUBLE) AS vy
  FROM (SELECT code_iris, code_insee, ring_no, unnest(string_split(ring, ',')) AS v,
               generate_subscripts(string_split(ring, ','), 1) AS v_no
        FROM zone_rings)
), zone_edges AS (
  SELECT * FROM (
    SELECT code_iris, code_insee, vx AS x1, vy AS y1,
           lead(vx) OVER (PARTITION BY code_iris, ring_no ORDER BY v_no) AS x2,
           lead(vy) OVER (PARTITION BY code_iris, ring_no ORDER BY v_no) AS y2
    FROM zone_vertices) WHERE x2 IS NOT NULL
), zone_boxes AS (
  SELECT code_iris, ANY_VALUE(code_insee) AS code_insee, MIN(vx) AS xmin, MAX(vx) AS xmax, MIN(vy) AS ymin, MAX(vy) AS ymax
  FROM zone_vertices GROUP BY code_iris
), located AS (
  SELECT p.pid, b.code_iris, b.code_insee AS zone_insee,
         SUM(CASE WHEN e.y1 <= p.lat AND e.y2 > p.lat
                       AND (e.x2 - e.x1) * (p.lat - e.y1) - (p.lon - e.x1) * (e.y2 - e.y1) > 0 THEN 1
                  WHEN e.y1 > p.lat AND e.y2 <= p.lat
                       AND (e.x2 - e.x1) * (p.lat - e.y1) - (p.lon - e.x1) * (e.y2 - e.y1) < 0 THEN -1
                  ELSE 0 END) AS winding,
         MAX(CASE WHEN (e.x2 - e.x1) * (p.lat - e.y1) - (p.lon - e.x1) * (e.y2 - e.y1) = 0
                       AND p.lon BETWEEN LEAST(e.x1, e.x2) AND GREATEST(e.x1, e.x2)
                       AND p.lat BETWEEN LEAST(e.y1, e.y2) AND GREATEST(e.y1, e.y2) THEN 1 ELSE 0 END) AS on_edge
  FROM located_points p
  JOIN zone_boxes b ON p.lon > b.xmin AND p.lon < b.xmax AND p.lat > b.ymin AND p.lat < b.ymax
  JOIN zone_edges e ON e.code_iris = b.code_iris
  GROUP BY p.pid, b.code_iris, b.code_insee
), point_zone AS (
  SELECT pid, code_iris, zone_insee FROM located WHERE winding <> 0 AND on_edge = 0
)
