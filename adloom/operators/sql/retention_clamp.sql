SELECT client_id, start_date, clamped, (start_date - (cursor_date - 7))::INT AS days_lost
FROM starts
