SELECT * REPLACE (
    coalesce(cod_barra, 'SIN_DATO') AS cod_barra,
    coalesce(desc_art, 'SIN_DATO') AS desc_art,
    coalesce(id_categ_n1, 'SIN_DATO') AS id_categ_n1,
    coalesce(unid_medida, 'SIN_DATO') AS unid_medida
)
FROM (SELECT DISTINCT * FROM mstr_articulos)
