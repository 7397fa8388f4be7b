SELECT id_miembro, ultima_transaccion, recency, frecuencia, monto FROM rfm_scores
