SELECT p.show_id, p.play_days, d.n_ticket_days, d.tickets_sold, d.revenue FROM (
  SELECT show_id, count(DISTINCT day) AS play_days FROM v_perf GROUP BY show_id
) p JOIN (
  SELECT show_id, count(*) AS n_ticket_days, CAST(sum(sold_today) AS BIGINT) AS tickets_sold, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue
  FROM p_tickets GROUP BY show_id
) d ON d.show_id = p.show_id
