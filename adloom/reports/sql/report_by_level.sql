SELECT report_level, account_id, if(depth >= 1, campaign_id, NULL) AS campaign_id,
       if(depth >= 2, adset_id, NULL) AS adset_id, if(depth >= 3, ad_id, NULL) AS ad_id, date_start,
       count(*) FILTER (is_impression) AS impressions, count(*) FILTER (is_click) AS clicks,
       count(DISTINCT person_id) FILTER (is_impression) AS reach,
       coalesce(sum(amount), 0)::DOUBLE AS spend,
       count(DISTINCT person_id) FILTER (is_click) AS unique_clicks
FROM log,
     (VALUES ('account', 0), ('campaign', 1), ('adset', 2), ('ad', 3)) levels(report_level, depth)
GROUP BY ALL
