SELECT * REPLACE (spend::DOUBLE AS spend) FROM breakdown_rows
