SELECT
    art_id, id_tienda, stock_fisico, last_sale,
    (fec_snapshot - last_sale)::INTEGER AS idle_days,
    (stock_fisico * precio_lista)::DECIMAL(28, 2) AS list_value
FROM (
    SELECT r.*, (
        SELECT max(fec_trans)
        FROM trans_ventas f
        WHERE f.art_id = r.art_id AND f.id_tienda = r.id_tienda
            AND qty_vendida > 0 AND fec_trans <= fec_snapshot
    ) AS last_sale
    FROM daily_readings r
    WHERE stock_fisico > 0 AND fec_snapshot = (SELECT max(fec_snapshot) FROM inv_stock_diario)
)
LEFT JOIN silver_products USING (art_id)
WHERE last_sale IS NULL OR idle_days > 90
