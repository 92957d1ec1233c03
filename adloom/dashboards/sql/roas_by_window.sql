WITH amounts AS (
    SELECT client_id, campaign_id, attribution_window, spend,
           [[e['1d_click'], e['7d_click'], e['28d_click'],
             e['1d_view'], e['7d_view'], e['28d_view']][n]
            FOR e IN actions IF e.action_type = 'purchase'] AS counts,
           [[e['1d_click'], e['7d_click'], e['28d_click'],
             e['1d_view'], e['7d_view'], e['28d_view']][n]
            FOR e IN action_values IF e.action_type = 'purchase'] AS worths
    FROM insights,
         (VALUES ('1d_click', 1), ('7d_click', 2), ('28d_click', 3),
                 ('1d_view', 4), ('7d_view', 5), ('28d_view', 6)) windows(attribution_window, n)
    WHERE campaign_id IS NOT NULL
),
totals AS (
    SELECT client_id, campaign_id, attribution_window,
           coalesce(sum(list_sum(counts)), 0)::DOUBLE AS purchases,
           coalesce(sum(list_sum(worths)), 0)::DOUBLE AS revenue,
           coalesce(sum(spend), 0)::DOUBLE AS spend
    FROM amounts GROUP BY ALL
)
SELECT *, revenue / nullif(spend, 0) AS roas, spend / nullif(purchases, 0) AS cost_per_purchase
FROM totals
