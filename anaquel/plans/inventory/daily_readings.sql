SELECT *,
    if(stock_fisico + stock_transito < stock_reservado, 0,
        stock_fisico + stock_transito - stock_reservado) AS stock_disponible
FROM silver_stock
WHERE art_id IS NOT NULL AND id_tienda IS NOT NULL AND fec_snapshot IS NOT NULL
QUALIFY id_snapshot = max(id_snapshot) OVER (PARTITION BY art_id, id_tienda, fec_snapshot)
