SELECT DISTINCT record_id, account_id, load_seq, id, name, status, thumbnail_url,
       object_story_spec.page_id AS object_story_spec__page_id,
       object_story_spec.link_data.link AS object_story_spec__link_data__link,
       object_story_spec.link_data.message AS object_story_spec__link_data__message,
       effective_object_story_id, call_to_action_type, object_type, template_url, url_tags,
       instagram_actor_id, product_set_id
FROM ad_creatives WHERE id IS NOT NULL
