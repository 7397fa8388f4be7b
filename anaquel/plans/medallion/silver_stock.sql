SELECT DISTINCT * FROM inv_stock_diario
