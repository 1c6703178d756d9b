-- Every raw operator name with the name that is shown.
SELECT raw_name,
    regexp_replace(replace(coalesce(raw_name, 'None'), 'ï¿½', 'ñ'), 'ñ+', 'ñ', 'g') AS repaired,
    coalesce(array_to_string(list_transform(
        regexp_extract_all(lower(repaired), '\p{L}+|\P{L}+'),
        lambda run: upper(left(run, 1)) || substr(run, 2)), ''), '') AS shown
FROM (SELECT nombre_empresa AS raw_name FROM trips UNION SELECT nombre_empresa FROM trip_revisions)
