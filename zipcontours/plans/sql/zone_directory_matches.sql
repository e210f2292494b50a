SELECT z.code_iris, z.code_insee, d.code_commune_insee, d.code_postal
FROM census_zones z JOIN postal_directory d ON ltrim(z.code_insee, '0') = ltrim(d.code_commune_insee, '0')
