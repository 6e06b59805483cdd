SELECT reduced_price, show_id, theatre_id, ticket_date FROM l_pairs
