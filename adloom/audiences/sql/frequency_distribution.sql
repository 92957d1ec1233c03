SELECT account_id, campaign_id, frequency, count(*) AS people,
       count(*) FILTER (clicked) AS clickers,
       (sum(count(*)) OVER (PARTITION BY account_id, campaign_id ORDER BY frequency DESC))::BIGINT
           AS people_at_least
FROM (
    SELECT account_id, campaign_id, person_id, count(*) AS frequency, bool_or(is_click) AS clicked
    FROM known_impressions GROUP BY ALL
)
GROUP BY account_id, campaign_id, frequency
