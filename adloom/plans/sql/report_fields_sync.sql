WITH asked AS (
    SELECT client_id, call
    FROM resolved JOIN starts USING (client_id) JOIN latest_daily_calls USING (account_id)
    WHERE day BETWEEN start_date AND DATE '2024-01-30'
    QUALIFY bool_and(succeeded) OVER (PARTITION BY client_id)
)
SELECT client_id, campaign_id, adset_id, ad_id, date_start, load_seq, impressions,
       spend::DOUBLE AS spend, record ->> 'ad_name' AS ad_name,
       record ->> 'inline_link_clicks' AS inline_link_clicks,
       record ->> 'quality_ranking' AS quality_ranking,
       CASE WHEN json_type(record, '$.video_play_actions') = 'ARRAY' THEN
           coalesce(array_to_string(record ->> '$.video_play_actions[*].value', ','), '')
       END AS video_play_values
FROM (
    SELECT client_id, campaign_id, adset_id, ad_id, date_start, load_seq, impressions, spend
    FROM insights
    UNION ALL BY NAME
    SELECT * EXCLUDE (raw) FROM accepted_records JOIN asked USING (call)
)
QUALIFY row_number() OVER (PARTITION BY client_id, campaign_id, adset_id, ad_id, date_start
                           ORDER BY load_seq DESC, record_id DESC NULLS LAST, pos DESC) = 1
