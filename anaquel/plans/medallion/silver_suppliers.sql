SELECT * REPLACE (
    coalesce(razon_social, 'SIN_DATO') AS razon_social,
    coalesce(pais_origen, 'SIN_DATO') AS pais_origen
)
FROM (SELECT DISTINCT * FROM mstr_proveedores)
