WITH {zone_tallies}
SELECT code_iris, code_postal, n FROM tallies
