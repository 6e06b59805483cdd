SELECT sponsor_id, theatre_id, donation_type, anchor_date,
       CASE WHEN upper(rtrim(donation_type)) IS NULL OR upper(rtrim(donation_type)) NOT IN ('SINGLE', 'MONTHLY', 'YEARLY') THEN 'unknown_type'
            WHEN anchor_date IS NULL THEN 'null_anchor' ELSE 'no_due_day' END AS reason
FROM v_sponsors WHERE sponsor_id NOT IN (SELECT sponsor_id FROM v_due)
