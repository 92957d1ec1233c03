SELECT account_id, campaign_id, pow(2, floor(log2(nth)))::BIGINT AS from_exposure,
       count(*) AS impressions, count(*) FILTER (is_click) AS clicks,
       coalesce(sum(amount), 0)::DOUBLE AS spend, 100 * avg(is_click::INT) AS ctr
FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, campaign_id, person_id
                                 ORDER BY ts, event_id) AS nth
    FROM known_impressions
)
GROUP BY ALL
