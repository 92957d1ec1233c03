SELECT client_id, campaign_id, count(*) AS days,
       pow(2, covar_pop(ln(clicks), ln(spend)) / var_pop(ln(spend))) AS doubling_gain,
       geomean(spend) AS typical_spend, geomean(clicks) AS typical_clicks
FROM campaign_days WHERE spend > 0 AND clicks > 0
GROUP BY client_id, campaign_id HAVING count(*) >= 7 AND count(DISTINCT spend) > 1
