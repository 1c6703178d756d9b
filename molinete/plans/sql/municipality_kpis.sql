-- uses: scoped_kpis
SELECT scope.name AS provincia, scope.part AS municipio, * EXCLUDE (scope)
FROM scoped_kpis WHERE scope.kind = 'place'
