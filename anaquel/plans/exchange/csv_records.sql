-- Non-empty delivered lines with their fields, which are null unless the line is a valid record.
SELECT *,
    CASE WHEN regexp_full_match(',' || linea, '(,("([^"]|"")*"|[^",\r\n]*))+') THEN list_transform(
        regexp_extract_all(',' || linea, ',("(?:[^"]|"")*"|[^",\r\n]*)', 1),
        lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
    ) END AS fields
FROM landing_csv
WHERE linea <> ''
