-- Ratios are rounded in integers, because DuckDB divides decimals as doubles.
SELECT client_id, campaign_id, adset_id, ad_id, date_start, date_stop,
       reach, impressions, frequency::DOUBLE AS frequency, clicks, unique_clicks,
       spend::DOUBLE AS spend, ctr::DOUBLE AS ctr, cpc::DOUBLE AS cpc, cpm::DOUBLE AS cpm,
       round((spend * 1000000::HUGEINT)::HUGEINT * 1000 * 100000
             // (if(impressions > 0, impressions, NULL) * 1000000::HUGEINT), -1) / 100000
                 AS cpm_calculado,
       round((spend * 1000000::HUGEINT)::HUGEINT * 100000
             // (if(clicks > 0, clicks, NULL) * 1000000::HUGEINT), -1) / 100000 AS cpc_calculado,
       round((spend * 1000000::HUGEINT)::HUGEINT * 100000
             // (if(reach > 0, reach, NULL) * 1000000::HUGEINT), -1) / 100000 AS cpp_calculado,
       round((clicks * 1000000::HUGEINT)::HUGEINT * 100 * 100000
             // (if(impressions > 0, impressions, NULL) * 1000000::HUGEINT), -1) / 100000
                 AS ctr_porcentaje,
       round((reach * 1000000::HUGEINT)::HUGEINT * 1000
             // (if(clicks > 0, clicks, NULL) * 1000000::HUGEINT), -1) / 1000 AS clicks_per_reach
FROM insights
