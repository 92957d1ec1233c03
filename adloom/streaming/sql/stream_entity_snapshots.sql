SELECT account_id, id, load_seq, record_id, name, effective_status, adset_id, campaign_id
FROM current_ads
