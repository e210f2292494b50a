WITH {crosswalk_sides}
SELECT code_insee, code_postal,
       CASE WHEN in_directory THEN 'directory_only' ELSE 'addresses_only' END AS side,
       COALESCE(n_addresses, 0) AS n_addresses
FROM both_sides WHERE n_addresses IS NULL OR NOT in_directory
