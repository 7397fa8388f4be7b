SELECT * REPLACE (
    coalesce(motivo_cod, 'SIN_DATO') AS motivo_cod,
    coalesce(canal_devolucion, 'SIN_DATO') AS canal_devolucion,
    coalesce(estado_devolucion, 'SIN_DATO') AS estado_devolucion
)
FROM (SELECT DISTINCT * FROM post_devoluciones)
