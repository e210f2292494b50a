WITH {crosswalk_sides}
SELECT code_insee, code_postal, COALESCE(n_addresses, 0) AS n_addresses,
       CASE WHEN SUM(COALESCE(n_addresses, 0)) OVER (PARTITION BY code_insee) > 0
            THEN COALESCE(n_addresses, 0) / SUM(COALESCE(n_addresses, 0)) OVER (PARTITION BY code_insee) END AS share,
       in_directory
FROM both_sides
