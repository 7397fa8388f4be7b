SELECT
    art_id, id_tienda, fec_snapshot, units_14d, stock_disponible,
    if(units_14d > 0, stock_disponible / (units_14d::DOUBLE / 14), 999) AS cobertura_dias,
    greatest(7, tiempo_repo_dias) AS dias_umbral_riesgo,
    coalesce(units_14d > 0 AND cobertura_dias <= dias_umbral_riesgo, false) AS alerta_quiebre
FROM (
    SELECT r.*, (
        SELECT coalesce(sum(qty_vendida), 0)::BIGINT
        FROM sales_fact f
        WHERE f.art_id = r.art_id AND f.id_tienda = r.id_tienda
            AND fec_trans BETWEEN fec_snapshot - 14 AND fec_snapshot
    ) AS units_14d
    FROM daily_readings r
)
LEFT JOIN product_dimension USING (art_id)
