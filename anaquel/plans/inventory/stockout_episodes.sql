WITH numbered AS (
    SELECT *,
        count(*) FILTER (stock_fisico > 0) OVER shelf AS run_no,
        lead(fec_snapshot) OVER shelf AS next_reading
    FROM daily_readings
    WHERE stock_fisico IS NOT NULL
    WINDOW shelf AS (PARTITION BY art_id, id_tienda ORDER BY fec_snapshot)
)
SELECT
    art_id, id_tienda,
    min(fec_snapshot) AS first_empty,
    max(fec_snapshot) AS last_empty,
    count(*) AS readings,
    last(next_reading ORDER BY fec_snapshot) AS restocked_on,
    (coalesce(restocked_on, last_empty + 1) - first_empty)::INTEGER AS days_out
FROM numbered
WHERE stock_fisico <= 0
GROUP BY art_id, id_tienda, run_no
