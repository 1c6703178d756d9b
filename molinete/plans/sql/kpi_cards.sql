-- uses: dashboard_kpis
WITH impacts AS (
    SELECT unnest([1, 2, 3]) AS card_no,
        unnest(['Impacto lluvias',
            'Impacto calor (≥' || coalesce(printf('%.0f', umbral), 'nan') || '°C)',
            'Fin de semana']) AS title,
        unnest([d_lluvia, d_calor, p_fin]) AS mean,
        unnest([imp_lluvia, imp_calor, imp_finde]) AS impact,
        unnest(['secos', 'templados', 'laborales']) AS other_days
    FROM dashboard_kpis
)
SELECT card_no, title,
    replace(format('{:,}', round_even(coalesce(mean, 0), 0)::BIGINT), ',', '.') || ' pas/día'
        AS headline,
    printf('%+.1f', impact) || '% vs ' || other_days AS detail, if(impact < 0, 'neg', 'pos') AS tone
FROM impacts
UNION ALL
SELECT 4, 'Empresa líder', top_empresa, printf('%.1f', cuota) || '% cuota de mercado', 'neutral'
FROM dashboard_kpis
