SELECT client_id, campaign_id, adset_id, ad_id, date_start, load_seq,
       reach, impressions, clicks, spend::DOUBLE AS spend,
       coalesce(len(actions), 0)::INT AS action_count
FROM synced_facts
