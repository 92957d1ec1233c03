SELECT account_id, campaign_id, adset_id, ad_id, sunday AS date_start, sunday + 6 AS date_stop,
       count(*) FILTER (is_impression) AS impressions, count(*) FILTER (is_click) AS clicks,
       count(DISTINCT person_id) FILTER (is_impression) AS reach,
       coalesce(sum(amount), 0)::DOUBLE AS spend
FROM (SELECT *, date_start - dayofweek(date_start)::INT AS sunday FROM log)
GROUP BY ALL
