WITH seen AS (
    SELECT
        canal, categoria,
        count(*) AS visitas,
        count(DISTINCT id_miembro) AS clientes_visitantes,
        count(DISTINCT id_miembro) FILTER (bought) AS clientes_compradores
    FROM categorised_visits
    LEFT JOIN (SELECT DISTINCT canal, categoria, id_miembro, true AS bought FROM categorised_sales)
        USING (canal, categoria, id_miembro)
    GROUP BY ALL
),
sold AS (
    SELECT canal, categoria, count(*) AS sales, sum(vr_venta_neto) AS net
    FROM categorised_sales
    GROUP BY ALL
)
SELECT
    canal, categoria, visitas, clientes_visitantes,
    coalesce(sales, 0) AS compras,
    coalesce(net, 0)::DECIMAL(28, 2) AS ventas_netas,
    clientes_compradores,
    coalesce(clientes_compradores / nullif(clientes_visitantes, 0), 0) AS tasa_conversion,
    coalesce(net::DOUBLE / sales, 0) AS ticket_promedio
FROM seen LEFT JOIN sold USING (canal, categoria)
