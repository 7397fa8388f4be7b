SELECT * REPLACE (
    coalesce(canal_visita, 'SIN_DATO') AS canal_visita,
    coalesce(tipo_interaccion, 'SIN_DATO') AS tipo_interaccion
)
FROM (SELECT DISTINCT * FROM mkt_visitas_canal)
