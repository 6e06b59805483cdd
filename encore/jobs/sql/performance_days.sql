SELECT host_id, company_id, show_id, date_start, date_end, day, first_day, run_days, travel_cost, staging_cost, daily_fee FROM v_perf
