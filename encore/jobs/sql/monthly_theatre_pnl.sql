SELECT theatre_id, month, label, CAST(sum(income) AS DECIMAL(18,2)) AS income, CAST(sum(cost) AS DECIMAL(18,2)) AS cost,
       count(*) AS n_postings
FROM (
  SELECT payer_id AS theatre_id, CAST(date_trunc('month', day) AS DATE) AS month, label, 0 AS income, amount AS cost FROM v_ledger WHERE payer_id IS NOT NULL
  UNION ALL SELECT receiver_id, CAST(date_trunc('month', day) AS DATE), label, amount, 0 FROM v_ledger WHERE receiver_id IS NOT NULL
) GROUP BY theatre_id, month, label
