WITH children(account_id, link, parent, target) AS (
    SELECT account_id, 'ad_sets.campaign_id', 'campaign', campaign_id::VARCHAR FROM current_ad_sets
    UNION ALL SELECT account_id, 'ads.campaign_id', 'campaign', campaign_id::VARCHAR
    FROM current_ads
    UNION ALL SELECT account_id, 'ads.adset_id', 'ad set', adset_id::VARCHAR FROM current_ads
    UNION ALL SELECT account_id, 'ads.creative.id', 'creative', creative.id FROM current_ads
    UNION ALL SELECT account_id, 'leads.ad_id', 'ad', ad_id::VARCHAR FROM current_leads
    UNION ALL SELECT account_id, 'insights.campaign_id', 'campaign', campaign_id::VARCHAR
    FROM insights
    UNION ALL SELECT account_id, 'insights.ad_id', 'ad', ad_id::VARCHAR FROM insights
),
parents(account_id, parent, target) AS (
    SELECT account_id, 'campaign', id::VARCHAR FROM current_campaigns
    UNION ALL SELECT account_id, 'ad set', id::VARCHAR FROM current_ad_sets
    UNION ALL SELECT account_id, 'ad', id::VARCHAR FROM current_ads
    UNION ALL SELECT account_id, 'creative', id FROM current_creatives
)
SELECT account_id, link, count(*) AS child_rows, count(*) - count(c.target) AS null_refs,
       count(c.target) - count(p.target) AS orphan_rows,
       count(DISTINCT c.target) - count(DISTINCT p.target) AS missing_parents
FROM children c LEFT JOIN parents p USING (account_id, parent, target)
GROUP BY ALL
