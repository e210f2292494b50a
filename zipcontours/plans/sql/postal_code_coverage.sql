WITH {clusters}, codes AS (
  SELECT code_postal FROM addresses WHERE code_postal IS NOT NULL
  UNION SELECT code_postal FROM postal_directory WHERE code_postal IS NOT NULL
), n_addr AS (
  SELECT code_postal, COUNT(*) AS n FROM addresses WHERE code_postal IS NOT NULL GROUP BY 1
), zones_per_code AS (
  SELECT code_postal, COUNT(DISTINCT code_iris) AS n FROM assigned WHERE code_postal IS NOT NULL GROUP BY 1
), clusters_per_code AS (
  SELECT code_postal, COUNT(DISTINCT cid) AS n FROM clustered WHERE cid IS NOT NULL GROUP BY 1
)
SELECT c.code_postal, COALESCE(a.n, 0) AS n_addresses,
       c.code_postal IN (SELECT code_postal FROM postal_directory WHERE code_postal IS NOT NULL) AS in_directory,
       COALESCE(z.n, 0) AS n_zones, COALESCE(k.n, 0) AS n_clusters,
       CASE WHEN z.n > 0 THEN 'zone' WHEN k.n > 0 THEN 'cluster'
            WHEN c.code_postal IN (SELECT code_postal FROM postal_directory WHERE code_postal IS NOT NULL) THEN 'centroid'
       END AS tier
FROM codes c LEFT JOIN n_addr a USING (code_postal) LEFT JOIN zones_per_code z USING (code_postal)
LEFT JOIN clusters_per_code k USING (code_postal)
