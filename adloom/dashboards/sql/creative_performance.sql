SELECT client_id, i.account_id, a.creative.id AS creative_id, c.name, object_type,
       call_to_action_type,
       count(DISTINCT ad_id) AS ad_count, sum(impressions)::BIGINT AS impressions,
       sum(clicks)::BIGINT AS clicks, sum(spend)::DOUBLE AS spend,
       100 * sum(clicks)::DOUBLE / nullif(sum(impressions), 0) AS ctr
FROM insights i
LEFT JOIN current_ads a ON a.account_id = i.account_id AND a.id = i.ad_id
LEFT JOIN current_creatives c ON c.account_id = i.account_id AND c.id = a.creative.id
GROUP BY ALL
