SELECT id, code_postal, code_insee, nom_voie, lon, lat, cad_parcelles,
       (lon IS NOT NULL AND lat IS NOT NULL) AS has_point
FROM addresses
