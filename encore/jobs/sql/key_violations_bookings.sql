SELECT host_id, company_id, show_id, count(*) AS n_rows, count(DISTINCT r) AS n_distinct
FROM (SELECT *, to_json(x) AS r FROM bookings x)
GROUP BY host_id, company_id, show_id HAVING count(*) > 1 OR bool_or(host_id IS NULL OR company_id IS NULL OR show_id IS NULL)
