SELECT
    p.* RENAME (activo AS activo_x),
    s.razon_social,
    s.pais_origen,
    s.tiempo_repo_dias,
    s.calificacion_calidad,
    s.activo AS activo_y,
    p.id_categ_n1 AS categoria_nivel_1,
    p.id_categ_n2 AS categoria_nivel_2,
    p.id_categ_n3 AS categoria_nivel_3,
    (p.precio_lista::DECIMAL(20, 2) * 0.30)::DECIMAL(20, 4) AS margen_estimado
FROM silver_products p
LEFT JOIN silver_suppliers s ON s.id_proveedor = p.id_proveedor
