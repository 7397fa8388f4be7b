WITH paid AS (
    SELECT id_trans, max(vr_venta_neto) AS paid
    FROM sales_fact
    GROUP BY id_trans
    HAVING count(*) = 1
),
refunded AS (
    SELECT id_trans_origen AS id_trans, count(*) AS return_count, sum(vr_reembolso) AS refunds
    FROM silver_returns
    WHERE estado_devolucion = 'Aprobada'
    GROUP BY id_trans_origen
)
SELECT
    id_trans,
    id_miembro,
    id_tienda,
    vr_venta_neto,
    return_count,
    refunds::DECIMAL(28, 2) AS refunds,
    (refunds - paid)::DECIMAL(28, 2) AS excess
FROM sales_fact
JOIN paid USING (id_trans)
JOIN refunded USING (id_trans)
WHERE refunds > paid
