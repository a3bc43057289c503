-- Active campaigns with the segment name of their cluster.
WITH act AS (
  SELECT p.id, p.promo_type, p.cluster_id,
         coalesce(s.segment, 'Cluster ' || coalesce(CAST(p.cluster_id AS VARCHAR), 'None')) AS segment_name, p.params, p.active
  FROM promo_configs p
  LEFT JOIN model_centers c ON c.cluster = p.cluster_id
  LEFT JOIN segment_catalog s ON s.pattern = c.pattern
  WHERE coalesce(p.active, false)
)
SELECT * FROM act
