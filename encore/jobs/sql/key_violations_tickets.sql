SELECT show_id, ticket_date, count(*) AS n_rows, count(DISTINCT r) AS n_distinct
FROM (SELECT *, to_json(x) AS r FROM tickets x)
GROUP BY show_id, ticket_date HAVING count(*) > 1 OR bool_or(show_id IS NULL OR ticket_date IS NULL)
