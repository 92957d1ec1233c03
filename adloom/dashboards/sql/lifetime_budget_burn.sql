WITH running AS (
    SELECT client_id, i.account_id, campaign_id, date_start, spend,
           TRY_CAST(regexp_extract(lifetime_budget, '^-?\d{1,18}$') AS BIGINT) * 0.01 AS allowed,
           sum(spend) OVER (PARTITION BY client_id, i.account_id, campaign_id ORDER BY date_start)
               AS so_far
    FROM insights i JOIN current_campaigns c ON c.account_id = i.account_id AND c.id = campaign_id
)
SELECT client_id, account_id, campaign_id, max(allowed)::DOUBLE AS budget,
       coalesce(sum(spend), 0)::DOUBLE AS spend,
       (max(allowed) - coalesce(sum(spend), 0))::DOUBLE AS remaining,
       min(date_start) FILTER (so_far >= allowed) AS exhausted_on
FROM running WHERE allowed > 0 GROUP BY ALL
