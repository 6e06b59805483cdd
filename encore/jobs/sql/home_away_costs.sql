SELECT company_id, CASE WHEN host_id = company_id THEN 'home' ELSE 'away' END AS kind,
       count(*) FILTER (WHERE first_day) AS n_runs, count(*) AS play_days,
       CAST(COALESCE(sum(travel_cost) FILTER (WHERE first_day AND host_id <> company_id), 0) AS DECIMAL(18,2)) AS travel,
       CAST(COALESCE(sum(staging_cost * run_days) FILTER (WHERE first_day AND host_id = company_id), 0) AS DECIMAL(18,2)) AS staging_paid,
       CAST(COALESCE(sum(staging_cost * run_days) FILTER (WHERE first_day AND host_id <> company_id), 0) AS DECIMAL(18,2)) AS staging_received,
       CAST(sum(daily_fee) AS DECIMAL(18,2)) AS fees
FROM v_perf GROUP BY 1, 2
