-- uses: scoped_kpis
SELECT * EXCLUDE (scope) FROM scoped_kpis WHERE scope.kind = 'country'
