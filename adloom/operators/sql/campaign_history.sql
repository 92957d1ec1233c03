WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY load_seq) AS run_no
    FROM (SELECT DISTINCT account_id, load_seq FROM campaigns)
),
listed AS (
    SELECT * FROM campaigns JOIN runs USING (account_id, load_seq) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id, id, load_seq ORDER BY record_id DESC) = 1
),
versions AS (
    SELECT account_id, id, effective_status, daily_budget, island,
           min(load_seq) AS from_load_seq, max(run_no) + 1 AS run_no
    FROM (
        SELECT *, run_no - row_number() OVER (
            PARTITION BY account_id, id, effective_status, daily_budget ORDER BY run_no) AS island
        FROM listed
    )
    GROUP BY ALL
)
SELECT account_id, id, from_load_seq, load_seq AS to_load_seq, effective_status, daily_budget,
       load_seq IS NULL AS is_current
FROM versions LEFT JOIN runs USING (account_id, run_no)
