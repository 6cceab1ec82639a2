SELECT nu_ano_avaliacao, co_uf, sg_uf, co_municipio, no_municipio, tp_serie, id_tipo_rede,
       pc_aluno_alfabetizado, vl_media_lp,
       COLUMNS('pc_aluno_nivel_(\d)_lp') AS 'pc_nivel_\1'
FROM aeeb_ts_municipio
WHERE co_municipio IS NOT NULL
