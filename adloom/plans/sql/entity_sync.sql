SELECT * EXCLUDE (account_id) FROM synced_objects
