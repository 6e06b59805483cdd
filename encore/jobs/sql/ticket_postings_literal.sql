SELECT day, show_id, ticket_date, CAST(NULL AS BIGINT) AS payer_id, receiver_id, sold_today, reduced_price, amount, 'Ticket Sold' AS label
FROM l_tickets
