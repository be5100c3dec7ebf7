SELECT 'parquet' AS format, * FROM shop_orders
UNION ALL
SELECT 'csv', * FROM shop_orders
