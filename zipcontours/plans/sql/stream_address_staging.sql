WITH {address_rules}
SELECT id, code_insee, code_postal, lon, lat FROM checked WHERE len(reasons) = 0
