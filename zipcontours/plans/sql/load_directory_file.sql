SELECT code_commune_insee, code_postal, ligne_5,
       CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN longitude END AS lon,
       CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN latitude END AS lat,
       (latitude IS NOT NULL AND longitude IS NOT NULL) AS has_point
FROM postal_directory
