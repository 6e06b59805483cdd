SELECT a.host_id, a.company_id AS a_company_id, a.show_id AS a_show_id, a.date_start AS a_date_start, a.date_end AS a_date_end,
       b.company_id AS b_company_id, b.show_id AS b_show_id, b.date_start AS b_date_start, b.date_end AS b_date_end,
       greatest(a.date_start, b.date_start) AS first_shared_day,
       CAST(least(a.date_end, b.date_end) - greatest(a.date_start, b.date_start) + 1 AS INTEGER) AS shared_days
FROM v_bookings a JOIN v_bookings b ON a.host_id = b.host_id
  AND a.date_start <= b.date_end AND b.date_start <= a.date_end
  AND (a.company_id, a.show_id, a.date_start, a.date_end, a.travel_cost, a.staging_cost, a.daily_fee)
    < (b.company_id, b.show_id, b.date_start, b.date_end, b.travel_cost, b.staging_cost, b.daily_fee)
