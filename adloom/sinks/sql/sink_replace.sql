SELECT client_id, id, load_seq, name, effective_status,
       TRY_CAST(regexp_extract(daily_budget, '^-?\d{1,18}$') AS BIGINT) AS daily_budget
FROM current_campaigns JOIN resolved USING (account_id)
