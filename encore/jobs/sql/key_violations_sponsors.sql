SELECT sponsor_id, count(*) AS n_rows, count(DISTINCT r) AS n_distinct
FROM (SELECT *, to_json(x) AS r FROM sponsors x)
GROUP BY sponsor_id HAVING count(*) > 1 OR bool_or(sponsor_id IS NULL)
