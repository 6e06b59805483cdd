SELECT label, count(*) AS n_rows, CAST(sum(amount) AS DECIMAL(18,2)) AS total_amount FROM v_ledger GROUP BY label
