SELECT payer_id, min(day) AS first_day FROM l_ledger WHERE balance <= -30000 GROUP BY payer_id
