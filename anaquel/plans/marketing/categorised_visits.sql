SELECT v.*, canal_visita AS canal, id_categ_n1 AS categoria
FROM silver_visits v JOIN silver_products USING (art_id)
