SELECT account_id, campaign_id, adset_id, ad_id, date_start, load_no,
       count(*) FILTER (seen AND is_impression) AS impressions,
       count(*) FILTER (seen AND is_click) AS clicks,
       coalesce(sum(amount) FILTER (seen), 0)::DOUBLE AS spend,
       count(*) FILTER (NOT seen) AS missed_events
FROM (
    SELECT *, if(date_start >= DATE '2024-01-12', 2, 1) AS load_no,
           load_no = 2 OR received_at < TIMESTAMP '2024-01-20' AS seen
    FROM log
)
GROUP BY ALL HAVING bool_or(seen)
