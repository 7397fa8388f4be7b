WITH shelves AS (
    SELECT *, stock_maximo_config - stock_disponible AS quantity
    FROM inventory_fact
    QUALIFY id_snapshot = max(id_snapshot) OVER (PARTITION BY art_id, id_tienda)
)
SELECT
    s.id_proveedor,
    id_tienda,
    count(*) AS line_count,
    sum(quantity)::BIGINT AS order_units,
    coalesce(sum(quantity * precio_lista), 0)::DECIMAL(28, 2) AS list_value,
    min(cobertura_dias) AS min_cover_days,
    fec_snapshot + tiempo_repo_dias::INTEGER AS expected_on,
    count(*) FILTER (cobertura_dias < tiempo_repo_dias) AS late_lines
FROM shelves s JOIN silver_products USING (art_id)
WHERE alerta_quiebre AND quantity > 0
    AND s.id_proveedor IN (SELECT id_proveedor FROM mstr_proveedores)
GROUP BY ALL
