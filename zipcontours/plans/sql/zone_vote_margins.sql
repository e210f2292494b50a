WITH {zone_tallies}
SELECT code_iris,
       MAX(CASE WHEN rk = 1 THEN code_postal END) AS first,
       MAX(CASE WHEN rk = 1 THEN n END) AS n_first,
       MAX(CASE WHEN rk = 2 THEN code_postal END) AS second,
       MAX(CASE WHEN rk = 2 THEN n END) AS n_second,
       MAX(CASE WHEN rk = 1 THEN n END) - COALESCE(MAX(CASE WHEN rk = 2 THEN n END), 0) AS margin,
       MAX(CASE WHEN rk = 1 THEN n END) / MAX(total) AS share_first
FROM ranked GROUP BY code_iris
