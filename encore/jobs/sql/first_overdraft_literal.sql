SELECT payer_id, min(day) AS first_day FROM l_ledger WHERE balance <= 0 GROUP BY payer_id
