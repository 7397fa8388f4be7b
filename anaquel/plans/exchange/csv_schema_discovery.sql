WITH headers AS (
    SELECT
        archivo, generate_subscripts(fields, 1)::INTEGER AS column_no, tabla,
        unnest(fields) AS column_name, len(fields) AS width
    FROM csv_records
    WHERE num_linea = 1
)
SELECT *, count(DISTINCT inferred_type) OVER (PARTITION BY tabla, column_name) > 1 AS type_drifts
FROM (
    SELECT
        h.archivo, column_no, h.tabla, column_name,
        count(id_linea) AS record_count,
        count(id_linea) - count(texts[column_no]) AS empty_count,
        CASE count(texts[column_no])
            WHEN 0 THEN NULL
            WHEN count(integers[column_no]) THEN 'bigint'
            WHEN count(reals[column_no]) THEN 'double'
            WHEN count(flags[column_no]) THEN 'boolean'
            ELSE 'string'
        END AS inferred_type
    FROM headers h LEFT JOIN csv_typed_records r ON r.archivo = h.archivo AND len(fields) = width
    GROUP BY h.archivo, column_no, h.tabla, column_name
)
