SELECT account_id, campaign_id, date_trunc('hour', ts) AS hour_start,
       count(*) FILTER (is_impression) AS impressions, count(*) FILTER (is_click) AS clicks,
       count(*) FILTER (is_conversion) AS conversions, coalesce(sum(amount), 0)::DOUBLE AS spend
FROM log GROUP BY ALL
