WITH spans AS (
    SELECT *, lag(fec_snapshot) OVER shelf AS since, lag(stock_fisico) OVER shelf AS earlier_stock
    FROM daily_readings
    WHERE stock_fisico >= 0
    WINDOW shelf AS (PARTITION BY art_id, id_tienda ORDER BY fec_snapshot)
)
SELECT
    art_id, id_tienda,
    count(*) AS interval_count,
    sum(sold)::BIGINT AS units_sold,
    sum(greatest(earlier_stock - sold - stock_fisico, 0))::BIGINT AS units_missing,
    sum(greatest(stock_fisico + sold - earlier_stock, 0))::BIGINT AS units_received
FROM (
    SELECT r.*, (
        SELECT coalesce(sum(qty_vendida), 0)
        FROM sales_fact f
        WHERE f.art_id = r.art_id AND f.id_tienda = r.id_tienda
            AND fec_trans > since AND fec_trans <= fec_snapshot
    ) AS sold
    FROM spans r
    WHERE since IS NOT NULL
)
GROUP BY ALL
