SELECT t.show_id, t.ticket_date, t.price,
       COALESCE(l.reduced_price, t.price) AS reduced_price, COALESCE(l.sold_total, 0) AS sold_total,
       COALESCE(l.sold_today, 0) AS sold_today, l.day AS last_day
FROM v_tickets t LEFT JOIN (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY show_id, ticket_date ORDER BY day DESC) AS rn FROM v_priced) WHERE rn = 1
) l ON l.show_id = t.show_id AND l.ticket_date = t.ticket_date
