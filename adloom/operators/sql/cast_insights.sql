SELECT record_id, campaign_id, adset_id, ad_id, date_start, date_stop,
       reach, impressions, clicks, unique_clicks,
       frequency::DOUBLE AS frequency, ctr::DOUBLE AS ctr, unique_ctr::DOUBLE AS unique_ctr,
       cpc::DOUBLE AS cpc, cpm::DOUBLE AS cpm, cpp::DOUBLE AS cpp, spend::DOUBLE AS spend,
       bad_fields = '' AS accepted, bad_fields
FROM typed_reports WHERE origin = 'landed'
