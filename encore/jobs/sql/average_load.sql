SELECT host_id, count(*) AS n_tickets, avg(total) AS average_load FROM (
  SELECT host_id, show_id, ticket_date, sum(sold_today) AS total FROM v_daily GROUP BY host_id, show_id, ticket_date
) GROUP BY host_id
