SELECT day, company_id AS payer_id, CAST(NULL AS BIGINT) AS receiver_id, travel_cost AS amount, 'Travel Costs' AS label,
       host_id, company_id, show_id, date_start, date_end,
       CASE WHEN host_id <> company_id THEN -travel_cost ELSE CAST(0 AS DECIMAL(18,2)) END AS payer_delta
FROM v_perf WHERE first_day
