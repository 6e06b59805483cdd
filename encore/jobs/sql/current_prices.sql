SELECT s.show_id, s.ticket_date, b.host_id, b.company_id, b.date_start, COALESCE(l.reduced_price, s.price) AS reduced_price
FROM v_tickets s JOIN v_bookings b ON b.show_id = s.show_id
LEFT JOIN (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY show_id, ticket_date ORDER BY day DESC) AS rn FROM v_priced) WHERE rn = 1
) l ON l.show_id = s.show_id AND l.ticket_date = s.ticket_date
