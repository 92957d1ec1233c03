SELECT client_id, record_id, load_seq, campaign_id, adset_id, ad_id, date_start,
       reach, impressions, clicks, spend::DOUBLE AS spend
FROM valid_rows JOIN resolved USING (account_id) JOIN starts USING (client_id)
WHERE date_start BETWEEN start_date AND least(start_date + 29, DATE '2024-01-30')
