WITH totals AS (
    SELECT client_id, account_id, date_trunc('month', date_start)::DATE AS month_start, ad_id,
           coalesce(sum(spend), 0) AS total, coalesce(sum(impressions), 0)::BIGINT AS impressions,
           coalesce(sum(clicks), 0)::BIGINT AS clicks
    FROM insights WHERE ad_id IS NOT NULL GROUP BY ALL
)
SELECT client_id, t.account_id, month_start,
       (row_number() OVER (PARTITION BY client_id, t.account_id, month_start
                           ORDER BY total DESC, ad_id))::INT AS place,
       ad_id, name AS ad_name, total::DOUBLE AS spend, impressions, clicks
FROM totals t LEFT JOIN current_ads a ON a.account_id = t.account_id AND a.id = ad_id
QUALIFY place <= 10
