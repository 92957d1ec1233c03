SELECT *, greatest(DATE '2024-01-30' - start_date + 1, 0)::INT AS days_due,
       (SELECT count(*) FROM insights i
        WHERE i.client_id = s.client_id AND date_start BETWEEN start_date AND DATE '2024-01-30')
           AS rows_reopened
FROM starts s
