WITH {clusters}
SELECT code_postal, lon, lat, reg, srid, cid, role FROM clustered
