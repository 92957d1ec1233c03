SELECT request_id, page_no, pos,
       coalesce(record ->> 'campaign_id', 'no_campaign_id') AS campaign_id,
       coalesce(record ->> 'adset_id', 'no_adset_id') AS adset_id,
       coalesce(record ->> 'ad_id', 'no_ad_id') AS ad_id,
       coalesce(record ->> 'date_start', 'no_date_start') AS date_start,
       record ->> 'spend' AS spend
FROM page_records
WHERE NOT (starts_with(campaign_id, 'no') AND length(campaign_id) >= 3)
