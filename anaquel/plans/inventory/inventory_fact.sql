WITH joined AS (
    SELECT
        r.*,
        (
            SELECT coalesce(sum(qty_vendida), 0)::DOUBLE / 14
            FROM sales_fact f
            WHERE f.art_id = r.art_id AND f.id_tienda = r.id_tienda
                AND fec_trans >= (SELECT max(fec_trans) - 14 FROM sales_fact)
        ) AS promedio_consumo_14dias,
        p.id_proveedor,
        p.id_categ_n1,
        coalesce(s.tiempo_repo_dias, 0) AS tiempo_repo_dias,
        s.razon_social,
        if(stock_fisico + stock_transito < stock_reservado, 0,
            stock_fisico + stock_transito - stock_reservado) AS stock_disponible
    FROM silver_stock r
    LEFT JOIN silver_products p ON p.art_id = r.art_id
    LEFT JOIN silver_suppliers s ON s.id_proveedor = p.id_proveedor
    WHERE fec_snapshot = (SELECT max(fec_snapshot) FROM silver_stock)
)
SELECT *,
    if(promedio_consumo_14dias > 0, stock_disponible / promedio_consumo_14dias, 999)
        AS cobertura_dias,
    7 * promedio_consumo_14dias AS demanda_estimada_7dias,
    promedio_consumo_14dias * tiempo_repo_dias AS demanda_durante_reabastecimiento,
    stock_disponible - demanda_estimada_7dias AS stock_proyectado_7dias,
    greatest(7, tiempo_repo_dias) AS dias_umbral_riesgo,
    coalesce(promedio_consumo_14dias > 0 AND cobertura_dias <= dias_umbral_riesgo, false)
        AS alerta_quiebre_7dias,
    alerta_quiebre_7dias AS alerta_quiebre,
    stock_disponible - stock_minimo_config AS diferencia_stock_minimo
FROM joined
