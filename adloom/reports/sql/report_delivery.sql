-- Ratios are rounded in integers, because DuckDB divides decimals as doubles.
WITH counts AS (
    SELECT account_id, campaign_id, adset_id, ad_id, date_start,
           count(*) FILTER (is_impression) AS impressions, count(*) FILTER (is_click) AS clicks,
           count(DISTINCT person_id) FILTER (is_impression) AS reach,
           coalesce(sum(amount), 0) AS spend,
           count(DISTINCT person_id) FILTER (is_click) AS unique_clicks
    FROM log GROUP BY ALL
)
SELECT * REPLACE (spend::DOUBLE AS spend),
       round((impressions * 1000000::HUGEINT)::HUGEINT * 10000000
             // (nullif(reach, 0) * 1000000::HUGEINT), -1) / 10000000 AS frequency,
       round((clicks * 1000000::HUGEINT)::HUGEINT * 100 * 10000000
             // (nullif(impressions, 0) * 1000000::HUGEINT), -1) / 10000000 AS ctr,
       round((unique_clicks * 1000000::HUGEINT)::HUGEINT * 100 * 10000000
             // (nullif(reach, 0) * 1000000::HUGEINT), -1) / 10000000 AS unique_ctr,
       round((spend * 1000000::HUGEINT)::HUGEINT * 10000000
             // (nullif(clicks, 0) * 1000000::HUGEINT), -1) / 10000000 AS cpc,
       round((spend * 1000000::HUGEINT)::HUGEINT * 1000 * 10000000
             // (nullif(impressions, 0) * 1000000::HUGEINT), -1) / 10000000 AS cpm,
       round((spend * 1000000::HUGEINT)::HUGEINT * 1000 * 10000000
             // (nullif(reach, 0) * 1000000::HUGEINT), -1) / 10000000 AS cpp
FROM counts
