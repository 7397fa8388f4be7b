SELECT
    fecha_actualizacion, id_miembro, semana_actualizacion, recency, frecuencia, monto,
    score_r, score_f, score_m, segmento_cliente
FROM rfm_scores_by_anchor
WHERE isodow(fecha_actualizacion) = 7
    OR fecha_actualizacion = (SELECT max(fec_trans) FROM trans_ventas)
