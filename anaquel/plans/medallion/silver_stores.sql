SELECT * REPLACE (
    coalesce(nom_tienda, 'SIN_DATO') AS nom_tienda,
    coalesce(tipo_tienda, 'SIN_DATO') AS tipo_tienda,
    coalesce(id_pais, 'SIN_DATO') AS id_pais
)
FROM (SELECT DISTINCT * FROM mstr_tiendas)
