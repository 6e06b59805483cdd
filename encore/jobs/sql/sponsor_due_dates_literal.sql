SELECT s.sponsor_id, s.theatre_id, c.day, upper(rtrim(s.donation_type)) AS donation_type, s.amount
FROM v_sponsors s JOIN calendar c ON s.anchor_date IS NOT NULL AND (
     (upper(rtrim(s.donation_type)) = 'SINGLE' AND c.day = s.anchor_date)
  OR (upper(rtrim(s.donation_type)) = 'MONTHLY' AND day(c.day) = day(s.anchor_date))
  OR (upper(rtrim(s.donation_type)) = 'YEARLY' AND day(c.day) = day(s.anchor_date) AND month(c.day) = month(s.anchor_date)))
