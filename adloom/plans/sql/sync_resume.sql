SELECT client_id, coalesce(b.n, 0) AS rows_before, b.last_day AS last_day_before,
       coalesce(a.n, 0) AS rows_after, a.last_day AS last_day_after,
       a.impressions::BIGINT AS impressions_after, a.spend::DOUBLE AS spend_after
FROM resolved
LEFT JOIN (
    SELECT client_id, count(*) AS n, max(date_start) AS last_day FROM insights GROUP BY ALL
) b USING (client_id)
LEFT JOIN (
    SELECT client_id, count(*) AS n, max(date_start) AS last_day,
           sum(impressions) AS impressions, sum(spend) AS spend
    FROM synced_facts GROUP BY ALL
) a USING (client_id)
