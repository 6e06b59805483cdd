SELECT td.show_id, td.ticket_date, td.day, td.host_id, td.company_id, th.capacity, td.days_to_event, td.n_performances
FROM v_ticket_days td JOIN v_theatres th ON th.theatre_id = td.show_id
