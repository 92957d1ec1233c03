WITH versions AS (
    SELECT * FROM valid_rows
    QUALIFY row_number() OVER (
        PARTITION BY account_id, campaign_id, adset_id, ad_id, date_start, load_seq
        ORDER BY record_id DESC) = 1
),
reloads AS (
    SELECT account_id, (raw.loaded_at::DATE - date_start)::INT AS age_days,
           impressions IS DISTINCT FROM lag(impressions) OVER runs
               OR clicks IS DISTINCT FROM lag(clicks) OVER runs
               OR spend IS DISTINCT FROM lag(spend) OVER runs AS differs,
           coalesce(spend, 0) - coalesce(lag(spend) OVER runs, 0)::DECIMAL(28, 6) AS change
    FROM versions
    WINDOW runs AS (PARTITION BY account_id, campaign_id, adset_id, ad_id, date_start
                    ORDER BY load_seq)
    QUALIFY row_number() OVER runs > 1
)
SELECT account_id, age_days, count(*) AS reloads, count(*) FILTER (differs) AS changed,
       sum(change)::DOUBLE AS spend_change, sum(abs(change))::DOUBLE AS abs_spend_change
FROM reloads GROUP BY ALL
