WITH tagged AS (
    SELECT client_id, date_start, clicks, spend, string_split(url_tags, '&') AS pieces,
           [p[12:] FOR p IN pieces IF starts_with(p, 'utm_source=')][1] AS utm_source,
           [p[12:] FOR p IN pieces IF starts_with(p, 'utm_medium=')][1] AS utm_medium,
           [p[14:] FOR p IN pieces IF starts_with(p, 'utm_campaign=')][1] AS utm_campaign
    FROM insights i
    LEFT JOIN current_ads a ON a.account_id = i.account_id AND a.id = i.ad_id
    LEFT JOIN current_creatives c ON c.account_id = i.account_id AND c.id = a.creative.id
)
SELECT client_id, date_start, utm_source, utm_medium, utm_campaign,
       sum(clicks)::BIGINT AS clicks, sum(spend)::DOUBLE AS spend
FROM tagged GROUP BY ALL
