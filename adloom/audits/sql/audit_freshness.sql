SELECT client_id, fecha_max, days_behind, state FROM coverage
