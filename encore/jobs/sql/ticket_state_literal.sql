SELECT show_id, ticket_date, price, reduced_price, sold_total, sold_today, last_day FROM l_state
