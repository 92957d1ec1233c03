SELECT DISTINCT record_id, account_id, load_seq, id, campaign_id, name, effective_status,
       (SELECT utc FROM times WHERE text = o.start_time) AS start_time,
       (SELECT utc FROM times WHERE text = o.end_time) AS end_time,
       TRY_CAST(regexp_extract(daily_budget, '^-?\d{1,18}$') AS BIGINT) AS daily_budget,
       TRY_CAST(regexp_extract(lifetime_budget, '^-?\d{1,18}$') AS BIGINT) AS lifetime_budget,
       optimization_goal, billing_event,
       TRY_CAST(regexp_extract(bid_amount, '^-?\d{1,18}$') AS BIGINT) AS bid_amount, bid_strategy,
       promoted_object.page_id AS promoted_object__page_id,
       promoted_object.event_type AS promoted_object__event_type,
       TRY_CAST(regexp_extract(targeting.age_min, '^-?\d{1,18}$') AS BIGINT) AS targeting__age_min,
       TRY_CAST(regexp_extract(targeting.age_max, '^-?\d{1,18}$') AS BIGINT) AS targeting__age_max,
       if(targeting.geo_locations.countries IS NULL, NULL,
          coalesce(array_to_string(targeting.geo_locations.countries, ','), '')) AS countries
FROM ad_sets o WHERE id IS NOT NULL
