SELECT * EXCLUDE (record_id, pos) FROM (
    SELECT client_id, call.report_level, (call.until_date - call.since_date + 1)::INT AS period_days,
           if(call.report_level <> 'account', campaign_id, NULL) AS campaign_id,
           if(call.report_level IN ('adset', 'ad'), adset_id, NULL) AS adset_id,
           if(call.report_level = 'ad', ad_id, NULL) AS ad_id,
           date_start, date_stop, load_seq, reach, impressions, clicks, spend::DOUBLE AS spend,
           record_id, pos
    FROM accepted_records JOIN resolved USING (account_id)
    WHERE call.report_level IN ('account', 'campaign', 'adset', 'ad')
)
QUALIFY row_number() OVER (
    PARTITION BY client_id, report_level, period_days, campaign_id, adset_id, ad_id, date_start
    ORDER BY load_seq DESC, record_id DESC, pos DESC) = 1
