SELECT client_id,
       count(*) FILTER (entity = 'campaigns') AS campaign_rows,
       count(*) FILTER (entity = 'ad_sets') AS ad_set_rows,
       count(*) FILTER (entity = 'ads') AS ad_rows,
       count(*) FILTER (entity = 'ad_creatives') AS creative_rows,
       count(*) FILTER (entity = 'leads') AS lead_rows,
       fecha_min, fecha_max, dias_unicos, total_registros, days_behind, state
FROM coverage LEFT JOIN synced_objects USING (client_id)
GROUP BY ALL
