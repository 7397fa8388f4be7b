WITH dated (table_name, calendar_date, is_row) AS (
    SELECT 'trans_ventas', fec_trans, true FROM silver_sales
    UNION ALL SELECT 'mkt_visitas_canal', fec_visita, true FROM silver_visits
    UNION ALL SELECT 'inv_stock_diario', fec_snapshot, true FROM silver_stock
    UNION ALL SELECT 'post_devoluciones', fec_devolucion, true FROM silver_returns
),
volumes AS (
    SELECT table_name, calendar_date, count(is_row) AS row_count
    FROM (
        SELECT table_name, unnest(
            generate_series(min(calendar_date), max(calendar_date), INTERVAL 1 DAY)
        )::DATE AS calendar_date
        FROM dated
        GROUP BY table_name
    )
    LEFT JOIN dated USING (table_name, calendar_date)
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN row_count < baseline / 2 THEN 'low' WHEN row_count > 2 * baseline THEN 'high'
        ELSE 'none'
    END AS alert
FROM (
    SELECT v.*, (
        SELECT CASE WHEN count(*) = 4 THEN median(e.row_count::DOUBLE) END
        FROM volumes e
        WHERE e.table_name = v.table_name AND v.calendar_date - e.calendar_date IN (7, 14, 21, 28)
    ) AS baseline
    FROM volumes v
)
