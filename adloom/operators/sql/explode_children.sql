WITH lists AS (
    SELECT client_id, campaign_id, adset_id, ad_id, date_start,
           unnest(['actions', 'action_values', 'cost_per_action_type', 'website_ctr']) AS list_name,
           unnest([actions, action_values, cost_per_action_type, website_ctr]) AS entries
    FROM insights
)
SELECT * EXCLUDE (entries, e), e.action_type, e.action_target_id, e.action_destination,
       e.value::DOUBLE AS value,
       e['1d_click']::DOUBLE AS click_1d, e['7d_click']::DOUBLE AS click_7d,
       e['28d_click']::DOUBLE AS click_28d, e['1d_view']::DOUBLE AS view_1d,
       e['7d_view']::DOUBLE AS view_7d, e['28d_view']::DOUBLE AS view_28d
FROM (SELECT *, unnest(range(len(entries)))::INT AS pos, unnest(entries) AS e FROM lists)
