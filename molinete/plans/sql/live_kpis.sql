-- uses: dashboard_kpis
SELECT *, (SELECT count(*) FROM served_trips) AS n_rows FROM dashboard_kpis
