SELECT r.request_id, r.tenant_id, r.batch_id, r.customer_id, l.result_id IS NOT NULL AS found,
       l.result_id, l.cluster, l.pattern, l.segment, l.recommendation, l.fuzzy_membership, l.lrfm, l.source, l.created_at
FROM result_requests r
LEFT JOIN (
    SELECT * FROM scoring_log
    QUALIFY row_number() OVER (PARTITION BY tenant_id, batch_id, customer_id ORDER BY created_at DESC, result_id DESC) = 1
) l ON l.tenant_id = r.tenant_id AND l.batch_id = r.batch_id AND l.customer_id = r.customer_id
