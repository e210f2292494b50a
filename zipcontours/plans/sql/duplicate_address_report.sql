WITH counted AS (
  SELECT id, COUNT(*) AS n_rows FROM addresses GROUP BY id HAVING COUNT(*) > 1
), dup AS (
  SELECT a.* FROM addresses a JOIN counted c USING (id)
), distinct_rows AS (
  SELECT id, COUNT(*) AS n_distinct FROM (SELECT DISTINCT * FROM dup) GROUP BY id
), as_text AS (
  SELECT id, COLUMNS(* EXCLUDE (id))::VARCHAR FROM dup
), long_form AS (
  SELECT id, col, val FROM as_text UNPIVOT INCLUDE NULLS (val FOR col IN (
    id_fantoir, numero, rep, nom_voie, code_postal, code_insee, nom_commune, code_insee_ancienne_commune, nom_ancienne_commune, x, y, lon, lat, type_position, alias, nom_ld, libelle_acheminement, nom_afnor, source_position, source_nom_voie, certification_commune, cad_parcelles))
), differing AS (
  SELECT id, list_sort(list(col)) AS differing FROM (
    SELECT id, col FROM long_form GROUP BY id, col
    HAVING COUNT(DISTINCT val) > 1 OR (COUNT(val) > 0 AND COUNT(val) < COUNT(*))
  ) GROUP BY id
)
SELECT c.id, c.n_rows, r.n_distinct, r.n_distinct > 1 AS conflicting,
       COALESCE(d.differing, []::VARCHAR[]) AS differing
FROM counted c JOIN distinct_rows r USING (id) LEFT JOIN differing d USING (id)
