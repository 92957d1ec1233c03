-- Ratios are rounded in integers, because DuckDB divides decimals as doubles.
SELECT client_id, campaign_id, date_start,
       sum(reach)::BIGINT AS reach_total, sum(impressions)::BIGINT AS impressions_total,
       sum(clicks)::BIGINT AS clicks_total, sum(spend)::DOUBLE AS spend_total,
       round((sum(spend) * 1000000::HUGEINT)::HUGEINT * 1000 * 100000
             // (nullif(sum(impressions), 0) * 1000000::HUGEINT), -1) / 100000 AS cpm_promedio,
       round((sum(spend) * 1000000::HUGEINT)::HUGEINT * 100000
             // (nullif(sum(clicks), 0) * 1000000::HUGEINT), -1) / 100000 AS cpc_promedio
FROM insights WHERE campaign_id IS NOT NULL GROUP BY ALL
