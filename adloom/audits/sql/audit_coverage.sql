SELECT * EXCLUDE (days_behind, state), total_registros = 0 AS is_empty FROM coverage
