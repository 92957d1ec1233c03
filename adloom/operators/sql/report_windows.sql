SELECT client_id, step_days, (day // step_days)::INT AS window_no,
       start_date + day::INT AS since_date, since_date + (step_days - 1) AS until_date,
       day < 30 AS in_capped_run
FROM (
    SELECT *, unnest(range(0, DATE '2024-01-30' - start_date + 1, step_days)) AS day
    FROM (SELECT *, unnest([1, 7]) AS step_days FROM starts)
)
