SELECT host_id, company_id, show_id, date_start, date_end FROM v_bookings b
WHERE NOT EXISTS (SELECT 1 FROM v_productions p WHERE p.theatre_id = b.company_id AND p.show_id = b.show_id)
