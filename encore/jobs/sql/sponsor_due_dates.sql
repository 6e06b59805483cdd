SELECT sponsor_id, theatre_id, day, donation_type, amount FROM v_due
