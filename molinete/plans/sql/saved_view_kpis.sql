-- uses: scoped_kpis
SELECT scope.name::BIGINT AS view_id, * EXCLUDE (scope) FROM scoped_kpis WHERE scope.kind = 'view'
