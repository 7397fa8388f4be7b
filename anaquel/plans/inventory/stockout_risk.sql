SELECT *,
    row_number() OVER (ORDER BY cobertura_dias, stock_proyectado_7dias, id_snapshot) AS urgency_rank
FROM inventory_fact
WHERE alerta_quiebre_7dias
