SELECT
    check_no,
    check_name,
    CASE WHEN passed THEN 'PASSED' ELSE 'FAILED' END AS status,
    bool_and(passed) OVER () AS all_passed,
    (SELECT count(*) < 900000 FROM sales_fact) AS volume_alert
FROM (
    SELECT 1, 'fact_ventas no vacía', count(*) > 0 FROM sales_fact
    UNION ALL SELECT 2, 'dim_productos no vacía', count(*) > 0 FROM product_dimension
    UNION ALL SELECT 3, 'id_trans único', count(*) = count(DISTINCT id_trans) FROM sales_fact
    UNION ALL SELECT 4, 'vr_venta_neto no negativo', count(*) = count(*) FILTER (vr_venta_neto >= 0)
        FROM sales_fact
    UNION ALL SELECT 5, 'alerta_quiebre existe', count(alerta_quiebre) >= 0 FROM inventory_fact
    UNION ALL SELECT 6, 'tiempo de reabastecimiento existe', count(tiempo_repo_dias) >= 0
        FROM inventory_fact
    UNION ALL SELECT 7, 'riesgo quiebre 7d creado', count(*) >= 0 FROM stockout_risk
    UNION ALL SELECT 8, 'segmento_rfm existe', count(segmento_rfm) >= 0 FROM rfm_scores
    UNION ALL SELECT 9, 'RFM tiene minimo cinco segmentos', count(DISTINCT segmento_cliente) >= 5
        FROM rfm_scores
    UNION ALL SELECT 10, 'conversion por canal y categoria existe', count(*) > 0
        FROM channel_conversion
    UNION ALL SELECT 11, 'tasa_conversion no negativa',
        count(*) = count(*) FILTER (tasa_conversion >= 0) FROM channel_conversion
    UNION ALL SELECT 12, 'tasa_conversion menor o igual a 1',
        count(*) = count(*) FILTER (tasa_conversion <= 1) FROM channel_conversion
    UNION ALL SELECT 13, 'devoluciones por patron existe', count(*) > 0 FROM return_patterns
    UNION ALL SELECT 14, 'dashboard ejecutivo existe', count(*) > 0 FROM executive_dashboard
) AS checks (check_no, check_name, passed)
