SELECT n.client_id, n.campaign_id, n.adset_id, n.ad_id, n.date_start,
       CASE WHEN o.load_seq IS NULL THEN 'inserted'
            WHEN o.load_seq > n.load_seq THEN 'stale'
            ELSE 'updated' END AS outcome,
       o.load_seq AS old_load_seq, o.impressions AS old_impressions, o.spend::DOUBLE AS old_spend,
       if(outcome = 'stale', o.load_seq, n.load_seq) AS new_load_seq,
       if(outcome = 'stale', o.impressions, n.impressions) AS new_impressions,
       if(outcome = 'stale', o.spend, n.spend)::DOUBLE AS new_spend
FROM (FROM newest_rows JOIN resolved USING (account_id)) n
LEFT JOIN insights o ON o.client_id = n.client_id AND o.date_start = n.date_start
  AND o.campaign_id IS NOT DISTINCT FROM n.campaign_id
  AND o.adset_id IS NOT DISTINCT FROM n.adset_id
  AND o.ad_id IS NOT DISTINCT FROM n.ad_id
