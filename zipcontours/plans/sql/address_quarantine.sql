WITH {address_rules}
SELECT id, code_insee, code_postal, reasons FROM checked WHERE len(reasons) > 0
