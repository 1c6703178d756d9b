-- uses: response_hours
SELECT r.response_id, r.site_id, r.status, count(h.dia_transporte) AS n_hours,
    min(h.dia_transporte) AS first_day, max(h.dia_transporte) AS last_day
FROM checked_responses r LEFT JOIN response_hours h USING (response_id)
GROUP BY ALL
