SELECT wkt, code_insee, nom_commune, iris, code_iris, nom_iris FROM census_zones
