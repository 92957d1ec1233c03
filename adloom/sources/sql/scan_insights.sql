SELECT record_id, account_id, load_seq, campaign_id, adset_id, ad_id, date_start,
       raw.reach, raw.impressions, raw.clicks, raw.spend,
       coalesce(len(raw.actions), 0)::INT AS action_count
FROM typed_reports
WHERE origin = 'landed' AND date_start BETWEEN DATE '2024-01-22' AND DATE '2024-01-30'
