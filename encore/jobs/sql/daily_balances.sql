SELECT theatre_id, day, count(*) AS n_legs, CAST(sum(delta) AS DECIMAL(18,2)) AS day_delta, max_by(balance, transaction_id) AS end_balance
FROM v_balances GROUP BY theatre_id, day
