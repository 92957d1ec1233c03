SELECT DISTINCT record_id, account_id, load_seq, id, adset_id, campaign_id,
       name, status, effective_status,
       (SELECT utc FROM times WHERE text = o.updated_time) AS updated_time,
       (SELECT utc FROM times WHERE text = o.created_time) AS created_time,
       TRY_CAST(regexp_extract(creative.id, '^-?\d{1,18}$') AS BIGINT) AS creative__id,
       TRY_CAST(regexp_extract(targeting.age_min, '^-?\d{1,18}$') AS BIGINT) AS targeting__age_min,
       TRY_CAST(regexp_extract(targeting.age_max, '^-?\d{1,18}$') AS BIGINT) AS targeting__age_max,
       len(targeting.geo_locations.countries)::INT AS country_count,
       len(tracking_specs)::INT AS tracking_spec_count,
       len(conversion_specs)::INT AS conversion_spec_count
FROM ads o WHERE id IS NOT NULL
