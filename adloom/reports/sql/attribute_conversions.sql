SELECT account_id, campaign_id, touch_ad_id AS ad_id, date_start, event_type AS action_type,
       count(*) FILTER (touch_type = 'click' AND window_days <= 1) AS click_1d,
       count(*) FILTER (touch_type = 'click' AND window_days <= 7) AS click_7d,
       count(*) FILTER (touch_type = 'click' AND window_days <= 28) AS click_28d,
       count(*) FILTER (touch_type = 'view' AND window_days <= 1) AS view_1d,
       count(*) FILTER (touch_type = 'view' AND window_days <= 7) AS view_7d,
       count(*) FILTER (touch_type = 'view' AND window_days <= 28) AS view_28d
FROM credits WHERE touch_event_id IS NOT NULL GROUP BY ALL
