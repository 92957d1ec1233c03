WITH aged AS (
    SELECT entity, account_id, id, record_id, name, effective_status,
           dense_rank() OVER (PARTITION BY entity, account_id ORDER BY load_seq DESC) AS age
    FROM (
        SELECT 'campaigns' AS entity, * FROM campaigns
        UNION ALL BY NAME SELECT 'ad_sets' AS entity, * FROM ad_sets
        UNION ALL BY NAME SELECT 'ads' AS entity, * FROM ads
    )
),
listed AS (
    SELECT * FROM aged WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity, account_id, id, age ORDER BY record_id DESC) = 1
)
SELECT entity, account_id, id,
       CASE WHEN o.age IS NULL THEN 'added' WHEN n.age IS NULL THEN 'removed' ELSE 'changed' END
           AS change,
       o.name AS old_name, n.name AS new_name,
       o.effective_status AS old_effective_status, n.effective_status AS new_effective_status
FROM (FROM listed WHERE age = 2) o FULL JOIN (FROM listed WHERE age = 1) n
    USING (entity, account_id, id)
WHERE change <> 'changed' OR o.name IS DISTINCT FROM n.name
   OR o.effective_status IS DISTINCT FROM n.effective_status
