-- Each record's fields read as every type; an element is null where the field does not fit.
SELECT *,
    list_transform(fields, lambda f: nullif(f, '')) AS texts,
    list_transform(fields, lambda f:
        try_cast(regexp_extract(f, '^-?[0-9]+$') AS BIGINT)) AS integers,
    list_transform(fields, lambda f:
        try_cast(regexp_extract(f, '^-?[0-9]+(\.[0-9][0-9]?)?$') AS DECIMAL(18, 2))) AS amounts,
    list_transform(fields, lambda f:
        try_cast(regexp_extract(f, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE)) AS reals,
    list_transform(fields, lambda f:
        try_cast(regexp_extract(f, '^(True|False)$') AS BOOLEAN)) AS flags,
    list_transform(fields, lambda f: CASE WHEN f NOT LIKE '0000%' THEN
        try_cast(regexp_extract(f, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) END) AS dates
FROM csv_records
WHERE num_linea <> 1
