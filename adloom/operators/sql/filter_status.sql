SELECT * FROM (
    SELECT 'campaigns' AS entity, account_id, id, name, status, effective_status
    FROM current_campaigns
    UNION ALL SELECT 'ad_sets', account_id, id, name, status, effective_status FROM current_ad_sets
    UNION ALL SELECT 'ads', account_id, id, name, status, effective_status FROM current_ads
)
WHERE effective_status IN ('ACTIVE', 'PAUSED')
