WITH checks AS (
    SELECT client_id, campaign_id, adset_id, ad_id, date_start,
           unnest(['frequency', 'ctr', 'unique_ctr', 'cpc', 'cpm', 'cpp']) AS measure,
           unnest([frequency, ctr, unique_ctr, cpc, cpm, cpp])::DECIMAL(38, 6) AS stated,
           unnest([impressions, clicks, unique_clicks, spend, spend, spend])::DECIMAL(38, 6)
               * unnest([1, 100, 100, 1, 1000, 1000]) AS numerator,
           unnest([reach, impressions, reach, clicks, impressions, reach]) AS divisor
    FROM insights
)
SELECT * EXCLUDE (numerator, divisor) REPLACE (stated::DOUBLE AS stated),
       numerator::DOUBLE / divisor AS recomputed
FROM checks WHERE divisor > 0 AND abs(stated * divisor - numerator) * 10000 > divisor
