SELECT account_id, id, ad_id, campaign_id, form_id,
       (SELECT utc FROM times WHERE text = o.created_time) AS created_time
FROM current_leads o SEMI JOIN current_ads a
  ON a.account_id = o.account_id AND a.id = o.ad_id AND a.effective_status = 'ACTIVE'
