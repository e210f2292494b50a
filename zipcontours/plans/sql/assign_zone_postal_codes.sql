WITH {assignment}
SELECT code_iris, code_insee, code_postal, method FROM assigned
