SELECT account_id, campaign_id, touch_type, lag_days, count(*) AS conversions, share_so_far
FROM (
    SELECT c.account_id, c.campaign_id, touch_type,
           (epoch_us(e.ts - t.ts) // 86400000000)::INT AS lag_days,
           cume_dist() OVER (PARTITION BY c.account_id, c.campaign_id, touch_type ORDER BY lag_days)
               AS share_so_far
    FROM credits c JOIN log e USING (event_id) JOIN log t ON t.event_id = touch_event_id
)
GROUP BY ALL
