SELECT theatre_id, CAST(sum(received) AS DECIMAL(18,2)) AS received, CAST(sum(paid) AS DECIMAL(18,2)) AS paid,
       CAST(sum(received) - sum(paid) AS DECIMAL(18,2)) AS net
FROM (
  SELECT payer_id AS theatre_id, 0 AS received, amount AS paid FROM v_ledger WHERE payer_id IS NOT NULL
  UNION ALL SELECT receiver_id, amount, 0 FROM v_ledger WHERE receiver_id IS NOT NULL
) GROUP BY theatre_id
