SELECT sale_id, count(*) AS n_rows, count(DISTINCT received_at) AS n_received,
       count(DISTINCT to_json({'a': show_id, 'b': ticket_date, 'c': ts, 'd': quantity, 'e': channel})) > 1 AS conflicting
FROM ticket_sales GROUP BY sale_id HAVING count(*) > 1
