WITH days AS (SELECT DISTINCT client_id, date_start FROM insights)
SELECT client_id,
       lag(date_start) OVER (PARTITION BY client_id ORDER BY date_start) + 1 AS gap_start,
       date_start - 1 AS gap_end, (date_start - gap_start)::INT AS missing_days,
       gap_start < fecha_max - 7 AS needs_backfill
FROM days JOIN coverage USING (client_id)
QUALIFY missing_days > 0
