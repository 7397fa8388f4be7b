SELECT
    art_id, id_tienda, id_snapshot, fec_snapshot, units_14d, h.stock_disponible,
    cobertura_dias, dias_umbral_riesgo
FROM current_stock_upsert JOIN inventory_cover_history h USING (art_id, id_tienda, fec_snapshot)
WHERE alerta_quiebre
