WITH sold AS (
    SELECT id_tienda, sum(vr_venta_neto) AS net
    FROM sales_fact
    WHERE fec_trans >= (SELECT max(fec_trans) - 90 FROM trans_ventas)
    GROUP BY id_tienda
),
stores AS (
    SELECT
        id_tienda,
        tipo_tienda,
        zona_distribucion,
        metros_cuadrados,
        coalesce(net, 0)::DECIMAL(28, 2) AS net_sales
    FROM store_dimension
    LEFT JOIN sold USING (id_tienda)
    WHERE metros_cuadrados > 0
),
rated AS (
    SELECT
        *,
        net_sales::DOUBLE / metros_cuadrados AS net_per_m2,
        (sum(net_sales) OVER peers)::DOUBLE / sum(metros_cuadrados) OVER peers AS peer_net_per_m2
    FROM stores
    WINDOW peers AS (PARTITION BY tipo_tienda, zona_distribucion)
)
SELECT *, CASE WHEN peer_net_per_m2 > 0 THEN net_per_m2 / peer_net_per_m2 END AS peer_index
FROM rated
