-- needs: segment_speeds
SELECT label, count(*) AS segments, quantile_cont(speed_kmh, 0.5) AS p50_kmh,
    quantile_cont(speed_kmh, 0.85) AS p85_kmh, quantile_cont(speed_kmh, 0.95) AS p95_kmh
FROM segment_speeds
WHERE speed_kmh IS NOT NULL
GROUP BY ALL
