SELECT * EXCLUDE (given), (given - list_count([updated_time, created_time, start_time, stop_time])
                                 - list_count([daily_budget, lifetime_budget]))::INT
                                     AS malformed_count
FROM (
    SELECT DISTINCT record_id, account_id, load_seq, id, name, status, effective_status, objective,
           (SELECT utc FROM times WHERE text = o.updated_time) AS updated_time,
           (SELECT utc FROM times WHERE text = o.created_time) AS created_time,
           (SELECT utc FROM times WHERE text = o.start_time) AS start_time,
           (SELECT utc FROM times WHERE text = o.stop_time) AS stop_time,
           TRY_CAST(regexp_extract(daily_budget, '^-?\d{1,18}$') AS BIGINT) AS daily_budget,
           TRY_CAST(regexp_extract(lifetime_budget, '^-?\d{1,18}$') AS BIGINT) AS lifetime_budget,
           list_count([o.updated_time, o.created_time, o.start_time, o.stop_time,
                       o.daily_budget, o.lifetime_budget]) AS given
    FROM campaigns o WHERE id IS NOT NULL
)
