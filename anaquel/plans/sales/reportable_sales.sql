SELECT f.*, p.id_categ_n1, s.id_pais, s.pais, s.nom_tienda
FROM sales_fact f
JOIN silver_products p USING (art_id)
JOIN store_dimension s USING (id_tienda)
WHERE fec_trans IS NOT NULL
