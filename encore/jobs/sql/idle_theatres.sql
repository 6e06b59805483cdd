SELECT t.theatre_id, t.city,
       CAST(COALESCE((SELECT sum(amount) FROM p_sponsors p WHERE p.receiver_id = t.theatre_id), 0) AS DECIMAL(18,2)) AS sponsor_income
FROM v_theatres t
WHERE t.theatre_id NOT IN (SELECT host_id FROM v_perf) AND t.theatre_id NOT IN (SELECT company_id FROM v_perf)
