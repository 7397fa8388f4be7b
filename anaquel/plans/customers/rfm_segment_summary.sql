SELECT
    semana_actualizacion, segmento_cliente,
    count(*) AS clientes,
    avg(recency) AS recency_promedio,
    avg(frecuencia) AS frecuencia_promedio,
    sum(monto)::DECIMAL(28, 2) AS monto_total
FROM rfm_scores
GROUP BY ALL
