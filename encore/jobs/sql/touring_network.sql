SELECT company_id, host_id, count(*) AS n_runs, CAST(sum(date_end - date_start + 1) AS BIGINT) AS run_days,
       CAST(sum(travel_cost) AS DECIMAL(18,2)) AS travel,
       CAST(sum(staging_cost * (date_end - date_start + 1)) AS DECIMAL(18,2)) AS staging,
       CAST(sum(daily_fee * (date_end - date_start + 1)) AS DECIMAL(18,2)) AS fees
FROM v_bookings WHERE host_id <> company_id GROUP BY company_id, host_id
