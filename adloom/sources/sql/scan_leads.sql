SELECT DISTINCT record_id, account_id, load_seq, id,
       (SELECT utc FROM times WHERE text = o.created_time) AS created_time,
       ad_id, ad_name, adset_id, campaign_id, form_id,
       coalesce(len(field_data), 0)::INT AS question_count,
       list_filter(field_data, lambda entry: entry.name = 'full_name')[1].values[1] AS full_name,
       list_filter(field_data, lambda entry: entry.name = 'email')[1].values[1] AS email,
       list_filter(field_data, lambda entry: entry.name = 'phone_number')[1].values[1]
           AS phone_number
FROM leads o WHERE id IS NOT NULL
