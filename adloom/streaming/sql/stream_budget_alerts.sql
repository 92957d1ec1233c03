WITH newest_so_far AS (
    SELECT account_id, campaign_id, date_start, arrived.record_id, coalesce(known.spend, 0) AS spend
    FROM valid_rows arrived JOIN valid_rows known USING (account_id, campaign_id, date_start)
    WHERE known.record_id <= arrived.record_id
    QUALIFY row_number() OVER (PARTITION BY arrived.record_id, known.adset_id, known.ad_id
                               ORDER BY known.load_seq DESC, known.record_id DESC) = 1
),
steps AS (
    SELECT n.account_id, campaign_id, date_start, n.record_id,
           TRY_CAST(regexp_extract(daily_budget, '^-?\d{1,18}$') AS BIGINT) * 0.01 AS budget,
           sum(spend) AS known_spend
    FROM newest_so_far n JOIN current_campaigns c ON c.account_id = n.account_id
        AND c.id = campaign_id
    GROUP BY ALL
)
SELECT * REPLACE (budget::DOUBLE AS budget, known_spend::DOUBLE AS known_spend)
FROM steps WHERE budget > 0 AND known_spend > budget
QUALIFY row_number() OVER (PARTITION BY account_id, campaign_id, date_start ORDER BY record_id) = 1
