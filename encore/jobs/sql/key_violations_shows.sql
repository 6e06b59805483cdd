SELECT show_id, count(*) AS n_rows, count(DISTINCT r) AS n_distinct
FROM (SELECT *, to_json(x) AS r FROM shows x)
GROUP BY show_id HAVING count(*) > 1 OR bool_or(show_id IS NULL)
