SELECT theatre_id, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS n_due, CAST(sum(amount) AS DECIMAL(18,2)) AS amount_due
FROM v_due GROUP BY 1, 2
