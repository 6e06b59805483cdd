, entry AS (
  SELECT t.theatre_id, trim(lower(t.city), ' ') AS city,
         CAST(date_trunc('month', l.day) AS DATE) AS month, l.label, l.income, l.cost
  FROM (SELECT payer_id AS id, day, label, 0 AS income, amount AS cost FROM v_ledger
        UNION ALL SELECT receiver_id, day, label, amount, 0 FROM v_ledger) l
  JOIN v_theatres t ON t.theatre_id = l.id
),
placed AS (
  SELECT 'theatre' AS level, city, theatre_id, month, label, income, cost FROM entry
  UNION ALL SELECT 'city', city, NULL, month, label, income, cost FROM entry
  UNION ALL SELECT 'network', NULL, NULL, month, label, income, cost FROM entry
),
timed AS (SELECT * FROM placed UNION ALL SELECT level, city, theatre_id, NULL, label, income, cost FROM placed),
labelled AS (SELECT * FROM timed UNION ALL SELECT level, city, theatre_id, month, NULL, income, cost FROM timed)
SELECT level, city, theatre_id, month, label, CAST(sum(income) AS DECIMAL(18,2)) AS income, CAST(sum(cost) AS DECIMAL(18,2)) AS cost,
       count(*) AS n_entries
FROM labelled GROUP BY level, city, theatre_id, month, label
