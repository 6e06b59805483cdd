SELECT reference, missing_id, count(*) AS n_rows FROM (
  SELECT 'tickets_show' AS reference, show_id AS missing_id FROM tickets WHERE show_id NOT IN (SELECT show_id FROM shows WHERE show_id IS NOT NULL)
  UNION ALL SELECT 'sponsors_theatre', theatre_id FROM sponsors WHERE theatre_id NOT IN (SELECT theatre_id FROM theatres WHERE theatre_id IS NOT NULL)
  UNION ALL SELECT 'productions_theatre', theatre_id FROM productions WHERE theatre_id NOT IN (SELECT theatre_id FROM theatres WHERE theatre_id IS NOT NULL)
  UNION ALL SELECT 'productions_show', show_id FROM productions WHERE show_id NOT IN (SELECT show_id FROM shows WHERE show_id IS NOT NULL)
  UNION ALL SELECT 'bookings_company', company_id FROM bookings WHERE company_id NOT IN (SELECT theatre_id FROM theatres WHERE theatre_id IS NOT NULL)
  UNION ALL SELECT 'bookings_show', show_id FROM bookings WHERE show_id NOT IN (SELECT show_id FROM shows WHERE show_id IS NOT NULL)
  UNION ALL SELECT 'bookings_host', host_id FROM bookings WHERE host_id NOT IN (SELECT theatre_id FROM theatres WHERE theatre_id IS NOT NULL)
) WHERE missing_id IS NOT NULL GROUP BY reference, missing_id
