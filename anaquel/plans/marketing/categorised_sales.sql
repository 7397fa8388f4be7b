SELECT f.*, canal_venta AS canal, id_categ_n1 AS categoria
FROM sales_fact f JOIN silver_products USING (art_id)
