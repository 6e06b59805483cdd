SELECT t.theatre_id, t.opening_budget,
       CAST(t.opening_budget + COALESCE((SELECT sum(delta) FROM v_legs l WHERE l.theatre_id = t.theatre_id), 0) AS DECIMAL(18,2)) AS closing_budget
FROM v_theatres t
