-- uses: scoped_kpis
SELECT scope.name::DATE AS month_start, * EXCLUDE (scope)
FROM scoped_kpis WHERE scope.kind = 'month'
