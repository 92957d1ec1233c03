SELECT field.key AS field_name, count(*) AS filled_rows,
       (SELECT count(*) FROM page_records) - count(*) AS null_rows,
       min(load_seq) AS first_load_seq, max(load_seq) AS last_load_seq
FROM (SELECT load_seq, unnest(map_entries(record::MAP(VARCHAR, JSON))) AS field FROM page_records)
WHERE json_type(field.value) <> 'NULL'
GROUP BY field.key
