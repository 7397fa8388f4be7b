WITH spans AS (
    SELECT *, greatest(stock_fisico, 0) AS on_hand, coalesce(
        lead(fec_snapshot) OVER (PARTITION BY art_id, id_tienda ORDER BY fec_snapshot) - 1,
        (SELECT max(fec_snapshot) FROM inv_stock_diario)
    ) AS valid_through
    FROM daily_readings
    WHERE stock_fisico IS NOT NULL
)
SELECT
    id_tienda,
    calendar_date,
    count(*) AS product_count,
    count(*) FILTER (calendar_date = fec_snapshot) AS read_today,
    count(*) FILTER (on_hand = 0) AS empty_products,
    sum(on_hand)::BIGINT AS units,
    coalesce(sum(on_hand * precio_lista), 0)::DECIMAL(28, 2) AS list_value
FROM (
    SELECT *,
        unnest(generate_series(fec_snapshot, valid_through, INTERVAL 1 DAY))::DATE AS calendar_date
    FROM spans
)
LEFT JOIN silver_products USING (art_id)
GROUP BY ALL
