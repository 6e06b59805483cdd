SELECT show_id, ticket_date, day, days_to_event, capacity, sold_today, sold_total, tier, reduced_price FROM v_priced
