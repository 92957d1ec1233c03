WITH
account_numbers AS (
    SELECT replace(coalesce(nullif(account_id, ''), id), 'act_', '') AS number, list_pos, time_zone
    FROM ad_accounts
    QUALIFY number <> '' AND row_number() OVER (PARTITION BY number ORDER BY list_pos) = 1
),
resolved AS (
    SELECT DISTINCT client_id, number AS account_id,
           coalesce(database_name, 'fb_' || client_id) AS destination
    FROM tenants JOIN account_numbers ON number = replace(account_id, 'act_', '')
),
current_campaigns AS (
    SELECT * FROM campaigns
    QUALIFY id IS NOT NULL AND load_seq = max(load_seq) OVER (PARTITION BY account_id)
        AND row_number() OVER (PARTITION BY account_id, load_seq, id ORDER BY record_id DESC) = 1
),
current_ad_sets AS (
    SELECT * FROM ad_sets
    QUALIFY id IS NOT NULL AND load_seq = max(load_seq) OVER (PARTITION BY account_id)
        AND row_number() OVER (PARTITION BY account_id, load_seq, id ORDER BY record_id DESC) = 1
),
current_ads AS (
    SELECT * FROM ads
    QUALIFY id IS NOT NULL AND load_seq = max(load_seq) OVER (PARTITION BY account_id)
        AND row_number() OVER (PARTITION BY account_id, load_seq, id ORDER BY record_id DESC) = 1
),
current_creatives AS (
    SELECT * FROM ad_creatives
    QUALIFY id IS NOT NULL AND load_seq = max(load_seq) OVER (PARTITION BY account_id)
        AND row_number() OVER (PARTITION BY account_id, load_seq, id ORDER BY record_id DESC) = 1
),
current_leads AS (
    SELECT * FROM leads
    QUALIFY id IS NOT NULL AND load_seq = max(load_seq) OVER (PARTITION BY account_id)
        AND row_number() OVER (PARTITION BY account_id, load_seq, id ORDER BY record_id DESC) = 1
),
synced_objects AS (
    SELECT client_id, objects.*
    FROM resolved JOIN (
        SELECT account_id, 'campaigns' AS entity, id::VARCHAR AS id, name,
               NULL::BIGINT AS parent_id, load_seq, record_id
        FROM current_campaigns
        UNION ALL
        SELECT account_id, 'ad_sets', id::VARCHAR, name, campaign_id, load_seq, record_id
        FROM current_ad_sets
        UNION ALL
        SELECT account_id, 'ads', id::VARCHAR, name, adset_id, load_seq, record_id FROM current_ads
        UNION ALL
        SELECT account_id, 'ad_creatives', id, name, NULL, load_seq, record_id
        FROM current_creatives
        UNION ALL
        SELECT account_id, 'leads', id::VARCHAR, NULL, ad_id, load_seq, record_id
        FROM current_leads l
        SEMI JOIN current_ads a ON a.account_id = l.account_id AND a.id = l.ad_id
    ) objects USING (account_id)
),
-- Every well-formed time that occurs in the snapshots, with the UTC moment that it names.
times AS (
    SELECT text,
           TRY_CAST(left(text, 19) AS TIMESTAMP)
               - if(text[20] = '+', 1, -1)
               * to_minutes(60 * TRY_CAST(text[21:22] AS INT) + TRY_CAST(text[23:24] AS INT)) AS utc
    FROM (
        SELECT unnest([updated_time, created_time, start_time, stop_time]) AS text FROM campaigns
        UNION SELECT unnest([start_time, end_time]) FROM ad_sets
        UNION SELECT unnest([updated_time, created_time]) FROM ads
        UNION SELECT created_time FROM leads
    )
    WHERE text ~ '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-]([01]\d|2[0-3])[0-5]\d'
      AND utc IS NOT NULL
),
good_attempts AS (
    SELECT DISTINCT * FROM report_pages
    WHERE CASE WHEN json_valid(body) THEN
        json_type(body, '$.data') = 'ARRAY'
        AND len(list_filter(json_type(body, '$.data[*]'), lambda kind: kind <> 'OBJECT')) = 0 END
),
kept_pages AS MATERIALIZED (
    SELECT * FROM good_attempts
    QUALIFY row_number() OVER (PARTITION BY request_id, page_no ORDER BY record_id DESC) = 1
),
complete_requests AS (
    SELECT request_id FROM kept_pages GROUP BY request_id
    HAVING list(page_no::BIGINT ORDER BY page_no) = range(1, count(*) + 1)
       AND last(body ->> '$.paging.next' ORDER BY page_no) IS NULL
),
page_records AS (
    SELECT * EXCLUDE (body),
           unnest(range(json_array_length(body, '$.data')::BIGINT))::INT AS pos,
           unnest(json_extract(body, '$.data[*]')) AS record
    FROM kept_pages
),
api_attempts AS MATERIALIZED (
    SELECT DISTINCT
           {account_id: account_id, edge: edge, load_seq: load_seq,
            object_id: if(edge IN ('leads', 'lookup'), object_id, NULL),
            report_level: if(edge = 'insights', report_level, NULL),
            since_date: if(edge = 'insights', since_date, NULL),
            until_date: if(edge = 'insights', until_date, NULL)} AS call,
           request_id, page_no, record_id, if(json_valid(body), body, NULL) AS page,
           (json_type(page, '$.data') = 'ARRAY' AND len(list_filter(
               json_type(page, '$.data[*]'), lambda kind: kind <> 'OBJECT')) = 0) IS TRUE AS good,
           NOT good AND (TRY_CAST((page -> '$.error.code')::VARCHAR AS DOUBLE) IN (
               1, 2, 4, 17, 32, 341, 613, 80000, 80001, 80002, 80003, 80004, 80005, 80006, 80014,
               800008, 800009)) IS TRUE AS passing
    FROM api_responses
),
arrived_pages AS MATERIALIZED (
    SELECT * FROM api_attempts
    WINDOW earlier AS (PARTITION BY call, request_id, page_no ORDER BY record_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY good AND page_no >= 1 AND count(*) OVER earlier < 3
        AND bool_and(passing) OVER earlier IS NOT FALSE
),
reached_pages AS MATERIALIZED (
    SELECT *, (page ->> '$.paging.next') IS NULL AS is_last FROM arrived_pages
    WINDOW earlier AS (PARTITION BY call, request_id ORDER BY page_no
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = page_no - 1
        AND bool_or((page ->> '$.paging.next') IS NULL) OVER earlier IS NOT TRUE
),
api_calls AS MATERIALIZED (
    SELECT call, count(DISTINCT request_id) = count_if(is_last) AS succeeded
    FROM (SELECT call, request_id, false AS is_last FROM api_attempts
          UNION ALL SELECT call, request_id, is_last FROM reached_pages)
    GROUP BY call
),
latest_daily_calls AS (
    SELECT *, call.account_id, call.since_date AS day FROM api_calls
    WHERE call.report_level = 'ad' AND call.since_date = call.until_date
    QUALIFY call.load_seq = max(call.load_seq) OVER (PARTITION BY call.account_id, call.since_date)
),
api_records AS (
    SELECT call, call.account_id, call.load_seq, record_id,
           unnest(range(json_array_length(page, '$.data')::BIGINT))::INT AS pos,
           unnest(json_extract(page, '$.data[*]')) AS record
    FROM reached_pages JOIN api_calls USING (call) WHERE succeeded
),
-- Report rows as text, from all ways in which they land.
report_texts AS (
    SELECT DISTINCT 'landed' AS origin, * FROM landed_insights
    UNION ALL BY NAME
    SELECT origin, call, record_id, account_id, load_seq, preset, pos, record,
           TRY_CAST(record ->> 'campaign_id' AS BIGINT) AS campaign_id,
           TRY_CAST(record ->> 'adset_id' AS BIGINT) AS adset_id,
           TRY_CAST(record ->> 'ad_id' AS BIGINT) AS ad_id,
           unnest(from_json(record, '{
               "date_start": "TEXT", "date_stop": "TEXT", "reach": "TEXT", "impressions": "TEXT",
               "clicks": "TEXT", "unique_clicks": "TEXT", "frequency": "TEXT", "ctr": "TEXT",
               "unique_ctr": "TEXT", "cpc": "TEXT", "cpm": "TEXT", "cpp": "TEXT",
               "spend": "TEXT"}'))
    FROM (SELECT 'page' AS origin, * FROM page_records SEMI JOIN complete_requests USING (request_id)
          UNION ALL BY NAME
          SELECT 'api' AS origin, * FROM api_records WHERE call.edge = 'insights')
    WHERE list_bool_and([
        regexp_full_match(id, '-?\d{1,18}') FOR id IN record ->> ['campaign_id', 'adset_id', 'ad_id']
    ]) IS NOT FALSE
),
report_values AS (
    SELECT t AS raw, origin, record_id, account_id, load_seq, campaign_id, adset_id, ad_id,
           TRY_CAST(regexp_extract(COLUMNS('^date_'), '^\d{4}-\d\d-\d\d$') AS DATE),
           TRY_CAST(regexp_extract(COLUMNS('^(reach|impressions|.*clicks)$'), '^-?\d{1,18}$')
               AS BIGINT),
           TRY_CAST(regexp_extract(COLUMNS('^(frequency|(unique_)?ctr|cp.|spend)$'),
               '^-?\d{1,12}(\.\d{1,6})?$') AS DECIMAL(18, 6))
    FROM report_texts t
),
typed_reports AS (
    SELECT *, concat_ws(',',
        if(clicks IS NULL AND raw.clicks IS NOT NULL, 'clicks', NULL),
        if(cpc IS NULL AND raw.cpc IS NOT NULL, 'cpc', NULL),
        if(cpm IS NULL AND raw.cpm IS NOT NULL, 'cpm', NULL),
        if(cpp IS NULL AND raw.cpp IS NOT NULL, 'cpp', NULL),
        if(ctr IS NULL AND raw.ctr IS NOT NULL, 'ctr', NULL),
        if(date_start IS NULL, 'date_start', NULL),
        if(date_stop IS NULL AND raw.date_stop IS NOT NULL, 'date_stop', NULL),
        if(frequency IS NULL AND raw.frequency IS NOT NULL, 'frequency', NULL),
        if(impressions IS NULL AND raw.impressions IS NOT NULL, 'impressions', NULL),
        if(reach IS NULL AND raw.reach IS NOT NULL, 'reach', NULL),
        if(spend IS NULL AND raw.spend IS NOT NULL, 'spend', NULL),
        if(unique_clicks IS NULL AND raw.unique_clicks IS NOT NULL, 'unique_clicks', NULL),
        if(unique_ctr IS NULL AND raw.unique_ctr IS NOT NULL, 'unique_ctr', NULL)) AS bad_fields
    FROM report_values
),
valid_rows AS (
    SELECT * FROM typed_reports WHERE origin = 'landed' AND bad_fields = ''
),
accepted_records AS (
    SELECT *, raw.call, raw.pos, raw.record FROM typed_reports
    WHERE origin = 'api' AND bad_fields = ''
      AND date_start BETWEEN (raw.call).since_date AND (raw.call).until_date
),
newest_rows AS (
    SELECT *, count(*) OVER (PARTITION BY account_id, campaign_id, adset_id, ad_id, date_start)
               AS versions
    FROM valid_rows
    QUALIFY row_number() OVER (PARTITION BY account_id, campaign_id, adset_id, ad_id, date_start
                               ORDER BY load_seq DESC, record_id DESC) = 1
),
breakdown_rows AS (
    SELECT client_id, p.preset, campaign_id, adset_id, ad_id, date_start,
           raw.record ->> p.one AS dim1, raw.record ->> p.two AS dim2,
           raw.record ->> p.three AS dim3, load_seq, reach, impressions, clicks, spend
    FROM typed_reports JOIN resolved USING (account_id)
    JOIN (VALUES
        ('ads_insights', NULL, NULL, NULL),
        ('ads_insights_age_and_gender', 'age', 'gender', NULL),
        ('ads_insights_country', 'country', NULL, NULL),
        ('ads_insights_platform_and_device',
            'publisher_platform', 'platform_position', 'impression_device'),
        ('ads_insights_region', 'region', NULL, NULL),
        ('ads_insights_dma', 'dma', NULL, NULL),
        ('ads_insights_hourly_advertiser',
            'hourly_stats_aggregated_by_advertiser_time_zone', NULL, NULL)
    ) p(preset, one, two, three) ON p.preset = raw.preset
    WHERE bad_fields = ''
    QUALIFY row_number() OVER (
        PARTITION BY client_id, p.preset, campaign_id, adset_id, ad_id, date_start, dim1, dim2, dim3
        ORDER BY load_seq DESC, record_id DESC, raw.pos DESC) = 1
),
coverage AS (
    SELECT client_id, min(date_start) AS fecha_min, max(date_start) AS fecha_max,
           count(DISTINCT date_start) AS dias_unicos, count(date_start) AS total_registros,
           (DATE '2024-01-30' - fecha_max)::INT AS days_behind,
           coalesce(['ahead', 'current', 'behind'][sign(days_behind) + 2], 'empty') AS state
    FROM (SELECT DISTINCT client_id FROM tenants) FULL JOIN insights USING (client_id)
    GROUP BY client_id
),
starts AS (
    SELECT DISTINCT client_id,
           coalesce(fecha_max, DATE '2024-01-30' - coalesce(initial_load_days, 365)) AS cursor_date,
           fecha_max IS NULL AS first_load,
           greatest(cursor_date - 7, DATE '2020-12-30') AS start_date,
           start_date > cursor_date - 7 AS clamped
    FROM tenants JOIN coverage USING (client_id)
),
-- The stored and the landed versions of each client's facts. A nightly load takes those due.
fact_versions AS (
    SELECT client_id, campaign_id, adset_id, ad_id, date_start, load_seq, NULL::BIGINT AS record_id,
           reach, impressions, clicks, spend,
           [unique_clicks, frequency, ctr, unique_ctr, cpc, cpm, cpp] AS other_measures,
           [[e.value::VARCHAR FOR e IN list] FOR list IN
               [actions, action_values, cost_per_action_type, website_ctr]] AS list_values,
           true AS due,
           [[a.action_type, a.action_target_id, a.value::VARCHAR] FOR a IN actions] AS actions
    FROM insights
    UNION ALL
    SELECT client_id, campaign_id, adset_id, ad_id, date_start, load_seq, record_id,
           reach, impressions, clicks, spend,
           [unique_clicks, frequency, ctr, unique_ctr, cpc, cpm, cpp],
           [[e.value FOR e IN list] FOR list IN
               [raw.actions, raw.action_values, raw.cost_per_action_type, raw.website_ctr]],
           date_start BETWEEN start_date AND DATE '2024-01-30',
           [[a.action_type, a.action_target_id, a.value] FOR a IN raw.actions]
    FROM valid_rows JOIN resolved USING (account_id) JOIN starts USING (client_id)
),
synced_facts AS (
    SELECT * FROM fact_versions WHERE due
    QUALIFY row_number() OVER (PARTITION BY client_id, campaign_id, adset_id, ad_id, date_start
                               ORDER BY load_seq DESC, record_id DESC NULLS LAST) = 1
),
merged_facts AS (
    SELECT * FROM fact_versions
    QUALIFY row_number() OVER (PARTITION BY client_id, campaign_id, adset_id, ad_id, date_start
                               ORDER BY load_seq DESC, record_id DESC NULLS LAST) = 1
),
campaign_days AS (
    SELECT client_id, campaign_id, date_start, coalesce(sum(spend), 0) AS spend,
           coalesce(sum(clicks), 0) AS clicks, coalesce(sum(impressions), 0) AS impressions
    FROM insights WHERE campaign_id IS NOT NULL GROUP BY ALL
),
log AS (
    SELECT DISTINCT *, ts::DATE AS date_start,
           coalesce(event_type IN ('view', 'click'), false) AS is_impression,
           coalesce(event_type = 'click', false) AS is_click,
           coalesce(event_type IN ('signup', 'purchase'), false) AS is_conversion
    FROM ad_events
),
known_impressions AS (
    SELECT * FROM log WHERE is_impression AND campaign_id IS NOT NULL AND person_id IS NOT NULL
),
credits AS (
    SELECT c.event_id, c.event_type, c.account_id, c.campaign_id, t.date_start,
           t.event_id AS touch_event_id, t.event_type AS touch_type, t.ad_id AS touch_ad_id,
           CASE WHEN t.ts >= c.ts - INTERVAL 1 DAY THEN 1
                WHEN t.ts >= c.ts - INTERVAL 7 DAY THEN 7
                WHEN t.ts IS NOT NULL THEN 28 END AS window_days
    FROM log c LEFT JOIN known_impressions t
      ON t.account_id = c.account_id AND t.campaign_id = c.campaign_id AND t.person_id = c.person_id
     AND (t.ts, t.event_id) < (c.ts, c.event_id) AND t.ts >= c.ts - INTERVAL 28 DAY
    WHERE c.is_conversion
    QUALIFY row_number() OVER (PARTITION BY c.event_id
                               ORDER BY t.is_click DESC, t.ts DESC, t.event_id DESC) = 1
)
