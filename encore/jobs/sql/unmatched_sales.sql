SELECT sale_id, show_id, ticket_date, day, quantity,
       CASE WHEN day < DATE '{start}' OR day > DATE '{end}' THEN 'outside_horizon'
            WHEN NOT EXISTS (SELECT 1 FROM v_tickets t WHERE t.show_id = s.show_id AND t.ticket_date = s.ticket_date) THEN 'no_ticket'
            ELSE 'not_playing' END AS reason
FROM v_sales s
WHERE NOT EXISTS (SELECT 1 FROM v_ticket_days td WHERE td.show_id = s.show_id AND td.ticket_date = s.ticket_date AND td.day = s.day)
