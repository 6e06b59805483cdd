SELECT show_id, ticket_date, day, host_id, company_id, capacity, days_to_event, n_performances FROM v_ticket_days
