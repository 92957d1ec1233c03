SELECT request_id, page_no, pos,
       record ->> 'ad_id' AS ad_id, record ->> 'date_start' AS date_start,
       record ->> 'impressions' AS impressions, record ->> 'spend' AS spend,
       record ->> 'age' AS age, record ->> 'gender' AS gender
FROM page_records WHERE preset = 'ads_insights_age_and_gender'
