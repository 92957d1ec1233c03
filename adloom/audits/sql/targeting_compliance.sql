WITH targets AS (
    SELECT account_id, id AS adset_id, list_distinct(targeting.geo_locations.countries) AS countries
    FROM current_ad_sets WHERE len(countries) > 0
)
SELECT account_id, adset_id, count(event_id) AS impressions,
       count(event_id) - count(country) AS unknown_impressions,
       count(*) FILTER (NOT list_contains(countries, country)) AS outside_impressions,
       coalesce(sum(amount) FILTER (NOT list_contains(countries, country)), 0)::DOUBLE
           AS outside_spend
FROM targets LEFT JOIN (FROM log WHERE is_impression) USING (account_id, adset_id)
GROUP BY ALL
