{assignment}, cluster_input AS (
  SELECT a.code_postal, a.lon, a.lat, m.reg
  FROM addresses a JOIN municipalities m ON m.com = a.code_insee
  WHERE a.lon IS NOT NULL AND a.lat IS NOT NULL AND a.code_postal IS NOT NULL
    AND a.code_postal NOT IN (SELECT code_postal FROM assigned WHERE code_postal IS NOT NULL)
  GROUP BY a.code_postal, a.lon, a.lat, m.reg
), pts AS (
  SELECT row_number() OVER () AS pk, c.*,
         COALESCE((SELECT r.srid FROM region_projections r
                   WHERE ltrim(r.region_code, '0') = ltrim(c.reg, '0') LIMIT 1), 2154) AS srid
  FROM cluster_input c
), to_project AS (
  SELECT pk, lon, lat, srid FROM pts
), {project_points}, xy AS (
  SELECT p.*, q.x, q.y FROM pts p JOIN projected q USING (pk)
), near AS (
  SELECT a.pk AS a, b.pk AS b, a.code_postal, a.srid
  FROM xy a JOIN xy b ON a.code_postal = b.code_postal AND a.srid = b.srid
  WHERE (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 2000.0 * 2000.0
), cores AS (
  SELECT a AS pk FROM near GROUP BY a HAVING COUNT(*) >= 5
), core_edges AS (
  SELECT n.a, n.b FROM near n JOIN cores ca ON ca.pk = n.a JOIN cores cb ON cb.pk = n.b
), reach(pk, label) AS MATERIALIZED (
  WITH RECURSIVE r(pk, label) AS (
    SELECT pk, pk FROM cores
    UNION
    SELECT e.b, r.label FROM r JOIN core_edges e ON e.a = r.pk
  ) SELECT pk, MIN(label) FROM r GROUP BY pk
), comps AS (
  SELECT r.label, ANY_VALUE(x.code_postal) AS code_postal, ANY_VALUE(x.srid) AS srid,
         MIN([x.x, x.y]) AS first_xy
  FROM reach r JOIN xy x ON x.pk = r.pk GROUP BY r.label
), numbered AS (
  SELECT label, CAST(row_number() OVER (PARTITION BY code_postal ORDER BY srid, first_xy[1], first_xy[2]) - 1 AS INTEGER) AS cid
  FROM comps
), core_cid AS (
  SELECT r.pk, n.cid FROM reach r JOIN numbered n USING (label)
), border_cid AS (
  SELECT n.a AS pk, MIN(cc.cid) AS cid FROM near n JOIN core_cid cc ON cc.pk = n.b
  WHERE n.a NOT IN (SELECT pk FROM cores) GROUP BY n.a
), clustered AS (
  SELECT x.code_postal, x.lon, x.lat, x.reg, x.srid,
         COALESCE(cc.cid, bc.cid) AS cid,
         CASE WHEN cc.cid IS NOT NULL THEN 'core' WHEN bc.cid IS NOT NULL THEN 'border' ELSE 'noise' END AS role
  FROM xy x LEFT JOIN core_cid cc ON cc.pk = x.pk LEFT JOIN border_cid bc ON bc.pk = x.pk
)
