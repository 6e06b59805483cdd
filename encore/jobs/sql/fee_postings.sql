SELECT day, payer_id, receiver_id, amount, label, host_id, company_id, show_id, date_start, date_end FROM p_fees
