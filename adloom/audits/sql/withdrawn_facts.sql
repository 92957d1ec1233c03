WITH newest AS (
    SELECT account_id, date_start, load_seq AS newest_load_seq, campaign_id, adset_id, ad_id
    FROM typed_reports WHERE origin = 'landed' AND date_start IS NOT NULL
    QUALIFY load_seq = max(load_seq) OVER (PARTITION BY account_id, date_start)
)
SELECT f.client_id, f.campaign_id, f.adset_id, f.ad_id, f.date_start, f.load_seq, newest_load_seq,
       f.impressions, f.clicks, f.spend::DOUBLE AS spend
FROM insights f JOIN resolved r USING (client_id)
JOIN newest n ON n.account_id = r.account_id AND n.date_start = f.date_start
WHERE newest_load_seq > f.load_seq
GROUP BY ALL
HAVING NOT bool_or(
    (n.campaign_id, n.adset_id, n.ad_id) IS NOT DISTINCT FROM (f.campaign_id, f.adset_id, f.ad_id))
