SELECT day, show_id, ticket_date, payer_id, receiver_id, sold_today, reduced_price, amount, label FROM p_tickets
