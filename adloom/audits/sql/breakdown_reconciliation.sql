WITH split AS (
    SELECT client_id, preset, campaign_id, adset_id, ad_id, date_start, count(*) AS slices,
           sum(impressions)::BIGINT AS split_impressions, sum(spend) AS split_spend
    FROM breakdown_rows GROUP BY ALL
)
SELECT s.* REPLACE (split_spend::DOUBLE AS split_spend),
       i.impressions AS stored_impressions, i.spend::DOUBLE AS stored_spend,
       CASE WHEN i.client_id IS NULL THEN 'missing'
            WHEN s.split_impressions IS DISTINCT FROM i.impressions
              OR s.split_spend IS DISTINCT FROM i.spend THEN 'different'
            ELSE 'equal' END AS state
FROM split s LEFT JOIN insights i ON i.client_id = s.client_id AND i.date_start = s.date_start
  AND i.campaign_id IS NOT DISTINCT FROM s.campaign_id
  AND i.adset_id IS NOT DISTINCT FROM s.adset_id
  AND i.ad_id IS NOT DISTINCT FROM s.ad_id
