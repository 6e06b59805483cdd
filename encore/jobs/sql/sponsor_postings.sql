SELECT day, sponsor_id, payer_id, receiver_id, amount, label FROM p_sponsors
