SELECT event_id, event_type, touch_event_id, touch_type, touch_ad_id, window_days FROM credits
