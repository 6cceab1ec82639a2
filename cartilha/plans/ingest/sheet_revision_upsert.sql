SELECT DISTINCT * FROM both_sheets WHERE origem = 'delivery'
UNION ALL
SELECT * FROM both_sheets
QUALIFY bool_and(origem = 'kept') OVER (PARTITION BY co_municipio, tp_rede)
