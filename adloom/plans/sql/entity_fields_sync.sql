WITH RECURSIVE listings AS (
    SELECT call FROM api_calls
    WHERE succeeded AND call.edge IN ('campaigns', 'ad_sets', 'ads', 'ad_creatives')
    QUALIFY call.load_seq = max(call.load_seq) OVER (PARTITION BY call.account_id, call.edge)
),
listed AS (
    SELECT account_id, call.edge AS entity, record ->> 'id' AS id, record
    FROM api_records SEMI JOIN listings USING (call)
    QUALIFY id IS NOT NULL
        AND row_number() OVER (PARTITION BY call, id ORDER BY record_id DESC, pos DESC) = 1
),
answers AS (
    SELECT account_id, call.object_id AS id, record AS answer FROM api_records
    WHERE call.edge = 'lookup'
    QUALIFY row_number() OVER (PARTITION BY account_id, id
                               ORDER BY load_seq DESC, record_id DESC, pos DESC) = 1
),
offered AS (
    SELECT account_id, entity, id, answer IS NOT NULL AS enriched, looked_up,
           unnest(map_entries(if(looked_up, answer, record)::MAP(VARCHAR, JSON))) AS field
    FROM listed LEFT JOIN answers USING (account_id, id), (VALUES (false), (true)) sides(looked_up)
),
nodes AS (
    SELECT account_id, entity, id, enriched, field.key AS path, []::BIGINT[] AS places,
           arg_max(field.value, looked_up::INT) AS node
    FROM offered
    WHERE json_type(field.value) <> 'NULL' AND NOT (looked_up AND field.key = 'id')
    GROUP BY ALL
    UNION ALL
    SELECT account_id, entity, id, enriched,
           if(json_type(node) = 'OBJECT', path || '__' || child.key, path),
           if(json_type(node) = 'ARRAY', list_append(places, TRY_CAST(child.key AS BIGINT)), places),
           child.value
    FROM (FROM nodes WHERE json_type(node) IN ('OBJECT', 'ARRAY')),
         LATERAL (SELECT key, value FROM json_each(node)) child
)
SELECT client_id, entity, id, path, coalesce(array_to_string(places, ','), '') AS positions,
       min(node ->> '$') AS value, enriched
FROM nodes JOIN resolved USING (account_id)
WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY', 'NULL')
GROUP BY ALL
