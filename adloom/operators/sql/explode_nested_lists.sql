WITH specs AS (
    SELECT account_id, id, path, unnest(range(len(entries))) AS outer_pos, unnest(entries) AS e
    FROM (
        SELECT account_id, id, unnest(['ads__tracking_specs', 'ads__conversion_specs']) AS path,
               unnest([tracking_specs, conversion_specs]) AS entries
        FROM current_ads
    )
),
answers AS (
    SELECT account_id, id, unnest(range(len(field_data))) AS outer_pos, unnest(field_data) AS e
    FROM current_leads
),
inner_lists(table_name, account_id, id, outer_pos, question, elements) AS (
    SELECT path || '__action_type', account_id, id, outer_pos, NULL, e.action_type FROM specs
    UNION ALL SELECT path || '__target_id', account_id, id, outer_pos, NULL, e.target_id FROM specs
    UNION ALL
    SELECT 'leads__field_data__values', account_id, id, outer_pos, e.name, e.values FROM answers
)
SELECT table_name, account_id, id, outer_pos::INT AS outer_pos,
       unnest(range(len(elements)))::INT AS inner_pos, question, unnest(elements) AS value
FROM inner_lists
