SELECT canal, categoria, clientes_visitantes, clientes_compradores, tasa_conversion
FROM channel_conversion
WHERE clientes_visitantes > 0
