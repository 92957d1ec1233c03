WITH splits AS (
    SELECT *, unnest([
        ['ads_insights'],
        ['ads_insights_age_and_gender', age, gender],
        ['ads_insights_country', country],
        ['ads_insights_platform_and_device', publisher_platform, platform_position,
            impression_device],
        ['ads_insights_region', region],
        ['ads_insights_dma', dma]
    ]) AS split
    FROM log
)
SELECT split[1] AS preset, account_id, campaign_id, date_start,
       split[2] AS dim1, split[3] AS dim2, split[4] AS dim3,
       count(*) FILTER (is_impression) AS impressions, count(*) FILTER (is_click) AS clicks,
       count(DISTINCT person_id) FILTER (is_impression) AS reach,
       coalesce(sum(amount), 0)::DOUBLE AS spend
FROM splits GROUP BY ALL
