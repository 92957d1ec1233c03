WITH budgets AS (
    SELECT budget_level, account_id, id AS object_id,
           TRY_CAST(regexp_extract(daily_budget, '^-?\d{1,18}$') AS BIGINT) * 0.01 AS budget
    FROM (
        SELECT 'campaign' AS budget_level, account_id, id, daily_budget FROM current_campaigns
        UNION ALL SELECT 'adset', account_id, id, daily_budget FROM current_ad_sets
    )
),
days AS (
    SELECT client_id, account_id, budget_level, object_id, date_start, budget,
           coalesce(sum(spend), 0) AS spend
    FROM (
        SELECT *, unnest(['campaign', 'adset']) AS budget_level,
               unnest([campaign_id, adset_id]) AS object_id
        FROM insights
    ) JOIN budgets USING (account_id, budget_level, object_id)
    WHERE budget > 0 GROUP BY ALL
)
SELECT * REPLACE (budget::DOUBLE AS budget, spend::DOUBLE AS spend),
       spend::DOUBLE / budget AS pacing, spend > budget AS overspent
FROM days
