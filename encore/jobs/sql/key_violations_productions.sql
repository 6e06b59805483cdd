SELECT theatre_id, show_id, count(*) AS n_rows, count(DISTINCT r) AS n_distinct
FROM (SELECT *, to_json(x) AS r FROM productions x)
GROUP BY theatre_id, show_id HAVING count(*) > 1 OR bool_or(theatre_id IS NULL OR show_id IS NULL)
