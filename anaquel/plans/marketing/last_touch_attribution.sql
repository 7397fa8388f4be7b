WITH touched AS (
    SELECT s.*, (
        SELECT max({'day': fec_visita, 'id': id_visita, 'channel': canal_visita})
        FROM silver_visits v
        WHERE v.id_miembro = s.id_miembro AND v.art_id = s.art_id
            AND fec_visita BETWEEN fec_trans - 14 AND fec_trans
    ) AS touch
    FROM sales_fact s
)
SELECT
    touch IS NOT NULL AS attributed,
    coalesce(touch.channel, 'Directo') AS touch_channel,
    canal_venta,
    count(*) AS sale_count,
    coalesce(sum(vr_venta_neto), 0)::DECIMAL(28, 2) AS net_sales,
    avg(fec_trans - touch.day) AS mean_lag_days
FROM touched
GROUP BY ALL
