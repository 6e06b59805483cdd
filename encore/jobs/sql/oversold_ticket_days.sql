SELECT show_id, ticket_date, day, host_id, capacity, sold_total, sold_total - capacity AS excess
FROM v_priced WHERE capacity IS NOT NULL AND sold_total > capacity
