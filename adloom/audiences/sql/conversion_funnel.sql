WITH after_clicks AS (
    SELECT *, event_type = 'signup' AND bool_or(is_click) OVER (
        PARTITION BY account_id, campaign_id, person_id ORDER BY ts, event_id) AS signs_up
    FROM log WHERE campaign_id IS NOT NULL AND person_id IS NOT NULL
),
after_signups AS (
    SELECT *, event_type = 'purchase' AND bool_or(signs_up) OVER (
        PARTITION BY account_id, campaign_id, person_id ORDER BY ts, event_id) AS purchases
    FROM after_clicks
)
SELECT account_id, campaign_id,
       count(DISTINCT person_id) FILTER (is_impression) AS reached,
       count(DISTINCT person_id) FILTER (is_click) AS clicked,
       count(DISTINCT person_id) FILTER (signs_up) AS signed_up,
       count(DISTINCT person_id) FILTER (purchases) AS purchased
FROM after_signups GROUP BY ALL HAVING reached > 0
