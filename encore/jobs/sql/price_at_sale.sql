SELECT s.sale_id, s.show_id, s.ticket_date, s.ts, s.quantity,
  COALESCE((SELECT p.reduced_price FROM v_priced p WHERE p.show_id = s.show_id AND p.ticket_date = s.ticket_date
            AND p.day = (SELECT max(q.day) FROM v_priced q WHERE q.show_id = s.show_id AND q.ticket_date = s.ticket_date AND q.day < s.day)),
           t.price) AS standing_price,
  (SELECT max(q.day) FROM v_priced q WHERE q.show_id = s.show_id AND q.ticket_date = s.ticket_date AND q.day < s.day) AS price_day,
  (SELECT p.reduced_price FROM v_priced p WHERE p.show_id = s.show_id AND p.ticket_date = s.ticket_date AND p.day = s.day) AS billed_price
FROM v_sales s JOIN v_tickets t ON t.show_id = s.show_id AND t.ticket_date = s.ticket_date
WHERE s.day BETWEEN DATE '{start}' AND DATE '{end}'
