SELECT client_id, id, record_id, ad_id, form_id,
       (SELECT utc FROM times WHERE text = o.created_time) AS created_time,
       list_filter(field_data, lambda entry: entry.name = 'email')[1].values[1] AS email
FROM leads o JOIN resolved USING (account_id) WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY client_id, id ORDER BY record_id) = 1
