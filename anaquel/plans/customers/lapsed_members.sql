WITH buyers AS (
    SELECT
        id_miembro,
        max(fec_trans) AS last_sale,
        ((SELECT max(fec_trans) FROM trans_ventas) - max(fec_trans))::INTEGER AS idle_days,
        count(*) AS sale_count,
        coalesce(sum(vr_venta_neto), 0)::DECIMAL(28, 2) AS net_sales
    FROM sales_fact
    WHERE id_miembro IS NOT NULL AND fec_trans >= (SELECT max(fec_trans) - 180 FROM trans_ventas)
    GROUP BY id_miembro
)
SELECT b.*, count(id_visita) AS visits_since, max(fec_visita) AS last_visit
FROM buyers b
LEFT JOIN silver_visits v ON v.id_miembro = b.id_miembro AND fec_visita > last_sale
WHERE idle_days BETWEEN 91 AND 180
GROUP BY ALL
