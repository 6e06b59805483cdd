SELECT payer_id, min(day) AS first_day FROM v_ledger
WHERE payer_id IN (SELECT theatre_id FROM v_theatres) AND balance <= 0 GROUP BY payer_id
