SELECT show_id, ticket_date, day, sold_today FROM v_daily
