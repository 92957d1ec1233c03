SELECT account_id, days_late, count(*) AS events, coalesce(sum(amount), 0)::DOUBLE AS spend,
       share_arrived
FROM (
    SELECT *, (received_at::DATE - date_start)::INT AS days_late,
           cume_dist() OVER (PARTITION BY account_id ORDER BY days_late) AS share_arrived
    FROM log
)
GROUP BY ALL
