SELECT co_municipio, count(DISTINCT co_uf) AS n_states, count(DISTINCT place) AS n_names,
       array_to_string(list_sort(list_distinct(list(co_uf))), ',') AS state_codes,
       array_to_string(list_sort(list_distinct(list(place))), '|') AS place_names
FROM (SELECT *, upper(trim(no_municipio, ' ')) AS place
      FROM (SELECT co_municipio, co_uf, no_municipio FROM silver_aeeb_municipio
            UNION SELECT co_municipio, co_uf, no_municipio FROM silver_metas_municipios
            UNION SELECT co_municipio, co_uf, no_municipio FROM silver_censo_escola))
WHERE co_municipio IS NOT NULL
GROUP BY co_municipio
HAVING n_states > 1 OR n_names > 1
