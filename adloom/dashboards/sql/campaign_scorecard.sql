WITH totals AS (
    SELECT client_id, i.account_id, campaign_id, name, objective, effective_status,
           min(date_start) AS first_day, max(date_start) AS last_day,
           count(DISTINCT date_start) AS days,
           sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
           sum(spend) AS spend
    FROM insights i LEFT JOIN current_campaigns c ON c.account_id = i.account_id
        AND c.id = campaign_id
    WHERE campaign_id IS NOT NULL GROUP BY ALL
)
SELECT * REPLACE (spend::DOUBLE AS spend), 100 * clicks::DOUBLE / nullif(impressions, 0) AS ctr,
       spend::DOUBLE / nullif(clicks, 0) AS cpc,
       spend::DOUBLE / nullif(sum(spend) OVER (PARTITION BY client_id), 0) AS spend_share
FROM totals
