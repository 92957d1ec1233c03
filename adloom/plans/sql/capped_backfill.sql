-- Each run gains 22 days: 30, less the cursor's own day and the 7 before it.
WITH runs AS (
    SELECT (n + 1)::INT AS run_no, DATE '2023-01-23' + (22 * n)::INT AS since_date,
           least(since_date + 29, DATE '2024-01-30') AS until_date
    FROM range(365) t(n) WHERE since_date + 7 < DATE '2024-01-30'
)
SELECT client_id, run_no, since_date, until_date,
       count(*) FILTER (date_start >= since_date) AS keys_loaded, count(date_start) AS rows_after,
       coalesce(sum(spend), 0)::DOUBLE AS spend_after
FROM (FROM resolved, runs) r
LEFT JOIN newest_rows n
  ON n.account_id = r.account_id AND date_start BETWEEN DATE '2023-01-23' AND until_date
GROUP BY ALL
