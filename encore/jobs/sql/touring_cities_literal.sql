SELECT b.host_id, b.company_id, t.city FROM v_bookings b JOIN v_theatres t ON t.theatre_id = b.company_id
WHERE b.host_id <> b.company_id
