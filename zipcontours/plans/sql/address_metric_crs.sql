SELECT m.typecom, m.com, m.reg,
       COALESCE((SELECT r.srid FROM region_projections r
                 WHERE ltrim(r.region_code, '0') = ltrim(m.reg, '0') LIMIT 1), 2154) AS srid,
       COALESCE((SELECT r.srid FROM region_projections r WHERE r.region_code = m.reg LIMIT 1), 2154) AS srid_literal
FROM municipalities m
