WITH touches AS (
    SELECT t.account_id, t.campaign_id, t.ad_id, coalesce(p.purchase_value, 0)::DOUBLE AS value,
           count(*) OVER (PARTITION BY p.event_id) AS n
    FROM log p JOIN log t USING (account_id, person_id)
    WHERE p.event_type = 'purchase' AND t.is_impression
      AND (t.ts, t.event_id) < (p.ts, p.event_id) AND t.ts >= p.ts - INTERVAL 28 DAY
)
SELECT account_id, campaign_id, ad_id,
       fsum(1 / n) AS credited_purchases, fsum(value / n) AS credited_value
FROM touches GROUP BY ALL
