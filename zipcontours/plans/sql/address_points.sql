SELECT id, code_postal,
       CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN lon END AS lon,
       CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN lat END AS lat,
       (lon IS NOT NULL AND lat IS NOT NULL) AS has_point
FROM addresses
