WITH missing AS (
    SELECT client_id, account_id, day
    FROM resolved JOIN coverage USING (client_id)
    JOIN (SELECT DATE '2020-12-30' + range::INT AS day FROM range(1127))
      ON day BETWEEN fecha_min AND fecha_max
    ANTI JOIN (SELECT client_id, date_start AS day FROM insights) USING (client_id, day)
),
newest AS (
    SELECT call, date_start, impressions, spend FROM accepted_records
    QUALIFY row_number() OVER (PARTITION BY call, campaign_id, adset_id, ad_id
                               ORDER BY record_id DESC, pos DESC) = 1
)
SELECT client_id, day AS date_start,
       CASE WHEN succeeded IS NULL THEN 'unanswered' WHEN NOT succeeded THEN 'failed'
            WHEN count(newest.date_start) = 0 THEN 'empty' ELSE 'filled' END AS outcome,
       count(newest.date_start) AS row_count, sum(impressions)::BIGINT AS impressions,
       sum(spend)::DOUBLE AS spend
FROM missing LEFT JOIN latest_daily_calls USING (account_id, day) LEFT JOIN newest USING (call)
GROUP BY client_id, day, succeeded
