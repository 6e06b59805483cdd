SELECT theatre_id, count(*) AS n_rows, count(DISTINCT r) AS n_distinct
FROM (SELECT *, to_json(x) AS r FROM theatres x)
GROUP BY theatre_id HAVING count(*) > 1 OR bool_or(theatre_id IS NULL)
