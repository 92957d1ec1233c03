SELECT client_id, account_id, destination, count(DISTINCT record_id) AS row_count,
       count(DISTINCT ad_id) AS ad_count, max(load_seq) AS last_load_seq
FROM resolved FULL JOIN landed_insights USING (account_id)
GROUP BY ALL
