SELECT account_id, campaign_id, adset_id, ad_id, date_start, record_id, load_seq,
       reach, impressions, clicks, spend::DOUBLE AS spend, versions
FROM newest_rows
