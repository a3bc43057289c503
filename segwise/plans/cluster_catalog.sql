-- Each deployed cluster with its pattern, segment and recommendation (or the fallbacks).
SELECT c.cluster, c.center, c.m, coalesce(c.pattern, 'Tidak diketahui') AS pattern, coalesce(s.segment, 'Segmen tidak diketahui') AS segment, coalesce(s.recommendation, 'Tidak ada rekomendasi') AS recommendation
FROM model_centers c LEFT JOIN segment_catalog s ON s.pattern = coalesce(c.pattern, 'Tidak diketahui')
