-- Each customer's latest scoring with the lowest-id active campaign of its cluster.
WITH act AS (
  SELECT p.id, p.promo_type, p.cluster_id,
         coalesce(s.segment, 'Cluster ' || coalesce(CAST(p.cluster_id AS VARCHAR), 'None')) AS segment_name, p.params, p.active
  FROM promo_configs p
  LEFT JOIN model_centers c ON c.cluster = p.cluster_id
  LEFT JOIN segment_catalog s ON s.pattern = c.pattern
  WHERE coalesce(p.active, false)
), latest AS (SELECT * FROM scoring_log QUALIFY row_number() OVER (PARTITION BY tenant_id, customer_id ORDER BY created_at DESC, result_id DESC) = 1),
pick AS (SELECT * FROM act WHERE cluster_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY id) = 1)
SELECT l.tenant_id, l.customer_id, l.result_id, l.cluster, p.id AS applied_config_id, p.promo_type, p.params FROM latest l LEFT JOIN pick p ON p.cluster_id = l.cluster
