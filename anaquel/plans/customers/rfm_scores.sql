SELECT * FROM rfm_scores_by_anchor
WHERE fecha_actualizacion = (SELECT max(fec_trans) FROM trans_ventas)
