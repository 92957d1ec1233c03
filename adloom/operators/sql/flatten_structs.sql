SELECT account_id, id, name,
       promoted_object.page_id AS promoted_object__page_id,
       promoted_object.event_type AS promoted_object__event_type,
       TRY_CAST(regexp_extract(targeting.age_min, '^-?\d{1,18}$') AS BIGINT) AS targeting__age_min,
       TRY_CAST(regexp_extract(targeting.age_max, '^-?\d{1,18}$') AS BIGINT) AS targeting__age_max,
       if(targeting.geo_locations.countries IS NULL, NULL,
          coalesce(array_to_string(targeting.geo_locations.countries, ','), ''))
           AS targeting__geo_locations__countries
FROM current_ad_sets
