WITH held(client_id, table_name) AS (
    SELECT client_id, entity FROM synced_objects
    UNION ALL SELECT client_id, 'insights' FROM insights
),
wanted AS (
    SELECT client_id,
           unnest(['ad_creatives', 'ad_sets', 'ads', 'campaigns', 'insights', 'leads'])
               AS table_name
    FROM (SELECT client_id FROM resolved UNION SELECT client_id FROM insights)
)
SELECT client_id, table_name, count(held.client_id) AS row_count
FROM wanted LEFT JOIN held USING (client_id, table_name)
GROUP BY ALL
