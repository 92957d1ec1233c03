SELECT client_id, campaign_id, adset_id, ad_id, date_start, pos, load_seq,
       entry[1] AS action_type, entry[2] AS action_target_id,
       TRY_CAST(regexp_extract(entry[3], '^-?\d{1,12}(\.\d{1,6})?$') AS DOUBLE) AS value
FROM (SELECT *, unnest(range(len(actions)))::INT AS pos, unnest(actions) AS entry FROM merged_facts)
