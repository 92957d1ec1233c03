WITH held(client_id, object_name) AS (
    SELECT client_id, entity FROM synced_objects
    UNION ALL SELECT client_id, unnest(['insights', 'v_insights_con_metricas']) FROM synced_facts
    UNION ALL
    SELECT client_id, 'v_metricas_por_campana_dia' FROM synced_facts
    WHERE campaign_id IS NOT NULL GROUP BY client_id, campaign_id, date_start
    UNION ALL SELECT client_id, 'v_resumen_diario' FROM synced_facts GROUP BY client_id, date_start
),
wanted AS (
    SELECT *, unnest(['campaigns', 'ad_sets', 'ads', 'ad_creatives', 'leads', 'insights',
                      'v_insights_con_metricas', 'v_metricas_por_campana_dia', 'v_resumen_diario'])
                  AS object_name
    FROM resolved
)
SELECT client_id, object_name, destination,
       if(starts_with(object_name, 'v_'), 'view', 'table') AS kind,
       count(held.client_id) AS row_count
FROM wanted LEFT JOIN held USING (client_id, object_name)
GROUP BY ALL
