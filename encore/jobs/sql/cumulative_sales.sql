SELECT show_id, ticket_date, day, sold_today, sold_total FROM v_cumulative
