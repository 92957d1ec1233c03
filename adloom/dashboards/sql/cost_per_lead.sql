SELECT client_id, campaign_id, date_start, count(id) AS lead_count,
       coalesce(sum(spend), 0)::DOUBLE AS spend,
       coalesce(sum(spend), 0)::DOUBLE / nullif(count(id), 0) AS cost_per_lead
FROM (
    SELECT client_id, campaign_id, date_start, spend FROM insights
    SEMI JOIN resolved USING (client_id)
    UNION ALL BY NAME
    SELECT client_id, campaign_id, TRY_CAST(left(text, 10) AS DATE) AS date_start, id
    FROM current_leads JOIN resolved USING (account_id) JOIN times ON text = created_time
)
WHERE campaign_id IS NOT NULL GROUP BY ALL
