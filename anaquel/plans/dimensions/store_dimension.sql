SELECT
    * REPLACE (
        CASE
            WHEN tipo_tienda IN ('Hipermercado', 'Supermercado', 'Conveniencia', 'Ecommerce')
            THEN upper(tipo_tienda) ELSE tipo_tienda
        END AS tipo_tienda
    ),
    CASE id_pais
        WHEN 'CO' THEN 'Colombia' WHEN 'MX' THEN 'Mexico' WHEN 'CL' THEN 'Chile'
        WHEN 'PE' THEN 'Peru' WHEN 'EC' THEN 'Ecuador'
    END AS pais,
    'Ciudad_' || id_ciudad AS ciudad,
    CASE
        WHEN id_pais IN ('CO', 'EC', 'PE') THEN 'ANDINA' WHEN id_pais = 'MX' THEN 'NORTE' ELSE 'SUR'
    END AS zona_distribucion
FROM silver_stores
