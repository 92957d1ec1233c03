WITH marked AS (
    SELECT *, person_id IS NOT NULL AND count(*) FILTER (is_click) OVER person >= 20
                  AND avg(is_click::INT) OVER person > 0.5 AS robot
    FROM log WHERE is_impression
    WINDOW person AS (PARTITION BY account_id, person_id)
)
SELECT account_id, campaign_id, count(*) AS impressions, count(*) FILTER (is_click) AS clicks,
       count(DISTINCT person_id) FILTER (robot) AS robots,
       count(*) FILTER (robot AND is_click) AS robot_clicks,
       coalesce(sum(amount) FILTER (robot), 0)::DOUBLE AS robot_spend,
       100 * avg(is_click::INT) AS ctr, 100 * avg(is_click::INT) FILTER (NOT robot) AS clean_ctr
FROM marked GROUP BY ALL
