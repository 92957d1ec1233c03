SELECT request_id, page_no, pos, account_id, preset, report_day,
       record ->> 'ad_id' AS ad_id, record ->> 'date_start' AS date_start,
       record ->> 'impressions' AS impressions, record ->> 'spend' AS spend
FROM page_records
