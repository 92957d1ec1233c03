SELECT client_id, 'v_insights_con_metricas' AS view_name, count(*) AS row_count,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       sum(spend)::DOUBLE AS spend
FROM insights GROUP BY client_id
UNION ALL
SELECT client_id, 'v_metricas_por_campana_dia',
       count(DISTINCT (campaign_id, date_start)) FILTER (named),
       (sum(impressions) FILTER (named))::BIGINT, (sum(clicks) FILTER (named))::BIGINT,
       (sum(spend) FILTER (named))::DOUBLE
FROM (SELECT *, campaign_id IS NOT NULL AS named FROM insights) GROUP BY client_id
UNION ALL
SELECT client_id, 'v_resumen_diario', count(DISTINCT date_start),
       sum(impressions)::BIGINT, sum(clicks)::BIGINT, sum(spend)::DOUBLE
FROM insights GROUP BY client_id
