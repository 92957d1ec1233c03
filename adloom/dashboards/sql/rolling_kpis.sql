SELECT client_id, campaign_id, date_start,
       (sum(spend) OVER last_7)::DOUBLE AS spend_7d,
       100 * sum(clicks) OVER last_7 / nullif(sum(impressions) OVER last_7, 0) AS ctr_7d,
       spend_7d / nullif(sum(clicks) OVER last_7, 0) AS cpc_7d,
       (sum(spend) OVER last_28)::DOUBLE AS spend_28d,
       100 * sum(clicks) OVER last_28 / nullif(sum(impressions) OVER last_28, 0) AS ctr_28d,
       spend_28d / nullif(sum(clicks) OVER last_28, 0) AS cpc_28d,
       count(*) OVER last_28 AS days_28d
FROM campaign_days
WINDOW last_7 AS (PARTITION BY client_id, campaign_id ORDER BY date_start
                  RANGE INTERVAL 6 DAY PRECEDING),
       last_28 AS (PARTITION BY client_id, campaign_id ORDER BY date_start
                   RANGE INTERVAL 27 DAY PRECEDING)
