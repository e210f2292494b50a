WITH {clusters}
SELECT code_postal, cid, ANY_VALUE(srid) AS srid,
       COUNT(*) FILTER (WHERE role = 'core') AS n_core, COUNT(*) FILTER (WHERE role = 'border') AS n_border,
       MIN(lon) AS lon_min, MIN(lat) AS lat_min, MAX(lon) AS lon_max, MAX(lat) AS lat_max
FROM clustered WHERE cid IS NOT NULL GROUP BY code_postal, cid
