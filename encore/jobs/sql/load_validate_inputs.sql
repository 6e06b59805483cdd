SELECT table_name, reason, count(*) AS n_rows FROM (
  SELECT 'theatres' AS table_name, CASE
      WHEN theatre_id IS NULL THEN 'null_key'
      WHEN count(*) OVER (PARTITION BY theatre_id) > 1 THEN 'repeated_key'
      WHEN opening_budget IS NULL THEN 'null_money' END AS reason FROM t_theatres
  UNION ALL SELECT 'shows', CASE
      WHEN show_id IS NULL THEN 'null_key'
      WHEN count(*) OVER (PARTITION BY show_id) > 1 THEN 'repeated_key' END FROM t_shows
  UNION ALL SELECT 'tickets', CASE
      WHEN show_id IS NULL OR ticket_date IS NULL THEN 'null_key'
      WHEN count(*) OVER (PARTITION BY show_id, ticket_date) > 1 THEN 'repeated_key'
      WHEN price IS NULL THEN 'null_money' END FROM t_tickets
  UNION ALL SELECT 'sponsors', CASE
      WHEN sponsor_id IS NULL THEN 'null_key'
      WHEN count(*) OVER (PARTITION BY sponsor_id) > 1 THEN 'repeated_key'
      WHEN amount IS NULL THEN 'null_money' END FROM t_sponsors
  UNION ALL SELECT 'bookings', CASE
      WHEN host_id IS NULL OR company_id IS NULL OR show_id IS NULL THEN 'null_key'
      WHEN date_start IS NULL OR date_end IS NULL OR date_end < date_start THEN 'bad_dates'
      WHEN travel_cost IS NULL OR staging_cost IS NULL OR daily_fee IS NULL THEN 'null_money' END FROM t_bookings
) WHERE reason IS NOT NULL GROUP BY table_name, reason
