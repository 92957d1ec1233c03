-- Ratios are rounded in integers, because DuckDB divides decimals as doubles.
WITH totalled AS (
    SELECT *, coalesce(sum(amount) OVER report_row, 0) AS spend,
           count(*) FILTER (is_impression) OVER report_row AS impressions
    FROM log WINDOW report_row
        AS (PARTITION BY account_id, campaign_id, adset_id, ad_id, date_start)
),
kinds AS (
    SELECT account_id, campaign_id, adset_id, ad_id, date_start,
           event_type AS action_type, action_target_id, action_destination, spend, impressions,
           count(*) AS actions,
           (sum(purchase_value) FILTER (event_type = 'purchase'))::DOUBLE AS action_value,
           nullif(count(*) FILTER (is_click), 0) AS clicks
    FROM totalled WHERE is_click OR is_conversion GROUP BY ALL
)
SELECT * EXCLUDE (spend, impressions, clicks),
       round((spend * 1000000::HUGEINT)::HUGEINT * 10000000
             // (nullif(actions, 0) * 1000000::HUGEINT), -1) / 10000000 AS cost_per_action,
       round((clicks * 1000000::HUGEINT)::HUGEINT * 100 * 10000000
             // (nullif(impressions, 0) * 1000000::HUGEINT), -1) / 10000000 AS website_ctr
FROM kinds
