SELECT client_id, campaign_id, adset_id, ad_id, date_start, load_seq, record_id,
       reach, impressions, clicks, spend::DOUBLE AS spend
FROM merged_facts
