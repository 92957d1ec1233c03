SELECT client_id, cursor_date, first_load FROM starts
