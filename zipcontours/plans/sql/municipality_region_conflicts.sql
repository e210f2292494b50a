SELECT com, COUNT(*) AS n_rows,
       list_sort(list_distinct(list(typecom))) AS typecoms,
       list_sort(list_distinct(list(reg) FILTER (WHERE reg IS NOT NULL))) AS regs,
       BOOL_OR(reg IS NULL) AS has_null_reg
FROM municipalities GROUP BY com HAVING COUNT(*) > 1
