WITH visits AS (
    SELECT DISTINCT account_id, campaign_id, date_start, person_id FROM known_impressions
),
days AS (SELECT DISTINCT account_id, campaign_id, date_start FROM visits)
SELECT d.*, count(*) FILTER (v.date_start = d.date_start) AS reach,
       count(DISTINCT person_id) - count(DISTINCT person_id) FILTER (v.date_start < d.date_start)
           AS new_people,
       count(DISTINCT person_id) AS cumulative_reach, count(*) AS summed_reach
FROM days d JOIN visits v USING (account_id, campaign_id)
WHERE v.date_start <= d.date_start GROUP BY ALL
