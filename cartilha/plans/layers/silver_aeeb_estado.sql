SELECT nu_ano_avaliacao, co_uf, sg_uf, tp_serie, id_tipo_rede, pc_aluno_alfabetizado, vl_media_lp,
       COLUMNS('pc_aluno_nivel_(\d)_lp') AS 'pc_nivel_\1'
FROM aeeb_ts_estado
WHERE co_uf IS NOT NULL
