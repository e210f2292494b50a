WITH {zone_tallies}
SELECT code_iris,
       MAX(CASE WHEN rk = 1 THEN code_postal END) AS winner,
       MAX(total) AS n_addresses,
       MAX(CASE WHEN rk = 1 THEN n END) AS n_winner,
       BOOL_OR(rk = 1 AND code_postal IS NULL) AS null_won
FROM ranked GROUP BY code_iris
