WITH zones AS (
    SELECT number AS account_id, time_zone FROM account_numbers
    WHERE time_zone IN (SELECT name FROM pg_timezone_names())
),
moved AS (
    SELECT *, timezone(coalesce(time_zone, 'UTC'), timezone('UTC', ts)) AS local_ts
    FROM log LEFT JOIN zones USING (account_id)
)
SELECT account_id, campaign_id, local_ts::DATE AS date_start,
       strftime(local_ts, '%H:00:00 - %H:59:59') AS hour_label,
       count(*) FILTER (is_impression) AS impressions, count(*) FILTER (is_click) AS clicks,
       count(DISTINCT person_id) FILTER (is_impression) AS reach,
       coalesce(sum(amount), 0)::DOUBLE AS spend
FROM moved GROUP BY ALL
