WITH last_lookups AS (
    SELECT *, error_code IS NULL AS ok FROM ad_lookups
    QUALIFY row_number() OVER (PARTITION BY account_id, ad_id ORDER BY record_id DESC) = 1
)
SELECT a.account_id, a.id,
       coalesce(if(ok, l.name, NULL), a.name) AS name,
       coalesce(if(ok, l.effective_status, NULL), a.effective_status) AS effective_status,
       if(ok, preview_link, NULL) AS preview_link, if(ok, review_feedback, NULL) AS review_feedback,
       CASE ok WHEN true THEN 'ok' WHEN false THEN 'failed' ELSE 'missing' END AS lookup_state,
       error_code
FROM current_ads a LEFT JOIN last_lookups l ON l.account_id = a.account_id AND l.ad_id = a.id
