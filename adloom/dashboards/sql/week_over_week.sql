WITH weeks AS (
    SELECT client_id, campaign_id, date_trunc('week', date_start)::DATE AS week_start,
           count(*) AS days, sum(spend)::DOUBLE AS spend, sum(clicks)::BIGINT AS clicks
    FROM campaign_days GROUP BY ALL
)
SELECT w.*, p.spend AS prev_spend, p.clicks AS prev_clicks,
       w.spend / nullif(p.spend, 0) AS spend_ratio, w.clicks / nullif(p.clicks, 0) AS clicks_ratio
FROM weeks w LEFT JOIN weeks p
  ON p.client_id = w.client_id AND p.campaign_id = w.campaign_id AND p.week_start = w.week_start - 7
