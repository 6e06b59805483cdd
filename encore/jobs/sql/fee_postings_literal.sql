SELECT day, company_id AS payer_id, CAST(NULL AS BIGINT) AS receiver_id, travel_cost AS amount, 'Comedian Fees' AS label,
       host_id, company_id, show_id, date_start, date_end, -daily_fee AS payer_delta
FROM v_perf
