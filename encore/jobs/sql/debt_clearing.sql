, position AS (
  SELECT id, sum(change) AS position FROM (
    SELECT receiver_id AS id, amount AS change FROM p_staging WHERE receiver_id IS NOT NULL
    UNION ALL SELECT payer_id, -amount FROM p_staging WHERE receiver_id IS NOT NULL
  ) GROUP BY id HAVING sum(change) <> 0
),
stretch AS (
  SELECT id, position < 0 AS owes, sum(abs(position)) OVER (PARTITION BY position < 0 ORDER BY id) AS until, abs(position) AS length FROM position
)
SELECT d.id AS payer_id, c.id AS receiver_id,
       CAST(least(d.until, c.until) - greatest(d.until - d.length, c.until - c.length) AS DECIMAL(18,2)) AS amount
FROM stretch d JOIN stretch c ON d.owes AND NOT c.owes
WHERE least(d.until, c.until) > greatest(d.until - d.length, c.until - c.length)
