WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY account_id, campaign_id) AS reach
    FROM (SELECT DISTINCT account_id, campaign_id, person_id FROM known_impressions)
)
SELECT account_id, a.campaign_id AS campaign_a, b.campaign_id AS campaign_b,
       a.reach AS reach_a, b.reach AS reach_b, count(*) AS shared_people,
       count(*) / (a.reach + b.reach - count(*)) AS jaccard
FROM members a JOIN members b USING (account_id, person_id)
WHERE a.campaign_id < b.campaign_id
GROUP BY 1, 2, 3, 4, 5 HAVING count(*) >= 2
