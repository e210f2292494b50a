SELECT a.id, a.code_postal, a.code_insee, m.typecom, m.reg
FROM addresses a JOIN municipalities m ON m.com = a.code_insee
WHERE a.code_postal IS NOT NULL
