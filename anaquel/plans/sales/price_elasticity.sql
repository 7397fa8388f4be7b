SELECT
    id_categ_n1,
    count(*) AS sale_count,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS elasticity,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) ** 2 END AS r_squared
FROM (
    SELECT
        id_categ_n1,
        ln((precio_unitario_venta * 100)::BIGINT / (precio_lista * 100)::BIGINT) AS x,
        ln(qty_vendida) AS y
    FROM sales_fact JOIN silver_products USING (art_id)
    WHERE qty_vendida > 0 AND precio_lista > 0
        AND 2 * precio_unitario_venta BETWEEN precio_lista AND 4 * precio_lista
)
GROUP BY ALL
