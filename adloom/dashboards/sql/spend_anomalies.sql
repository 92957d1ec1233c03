WITH history AS (
    SELECT d.client_id, d.campaign_id, d.date_start, d.spend, h.spend::DECIMAL(38, 8) AS earlier,
           median(earlier) OVER (PARTITION BY d.client_id, d.campaign_id, d.date_start) AS usual
    FROM campaign_days d JOIN campaign_days h USING (client_id, campaign_id)
    WHERE d.date_start - h.date_start BETWEEN 1 AND 28
)
SELECT client_id, campaign_id, date_start, spend::DOUBLE AS spend, usual::DOUBLE AS usual_spend,
       median(abs(earlier - usual))::DOUBLE AS spread,
       if(spend > usual, 'high', 'low') AS direction, count(*) AS history_days
FROM history
GROUP BY client_id, campaign_id, date_start, history.spend, usual
HAVING count(*) >= 7 AND abs(history.spend - usual) > 5 * median(abs(earlier - usual))
