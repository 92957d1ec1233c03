SELECT DISTINCT client_id,
       CASE WHEN number IS NOT NULL THEN 'resolved'
            WHEN t.account_id <> '' THEN 'not_found'
            ELSE 'skipped' END AS state,
       number AS account_id, list_pos, time_zone,
       coalesce(database_name, 'fb_' || client_id) AS destination
FROM tenants t LEFT JOIN account_numbers ON number = replace(t.account_id, 'act_', '')
