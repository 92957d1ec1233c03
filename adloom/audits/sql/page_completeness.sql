SELECT request_id, count(DISTINCT record_id) AS attempts,
       count(DISTINCT record_id) FILTER (record_id NOT IN (SELECT record_id FROM good_attempts))
           AS failed_attempts,
       (SELECT count(*) FROM kept_pages k WHERE k.request_id = p.request_id) AS kept_pages,
       (SELECT count(*) FROM page_records r WHERE r.request_id = p.request_id) AS records,
       request_id IN (FROM complete_requests) AS complete
FROM report_pages p GROUP BY request_id
