-- uses: operator_market_share
SELECT ranking::INT AS ranking, nombre_empresa, pasajeros, cuota
FROM operator_market_share WHERE ranking <= 10
