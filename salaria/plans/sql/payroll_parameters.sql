-- The twelve payroll parameters pivoted into one row.
SELECT
    CAST(max(CASE WHEN cod_parametro = 'SMLMV' THEN valor_numerico END) AS DECIMAL(12,2)) AS SMLMV,
    CAST(max(CASE WHEN cod_parametro = 'AUX_TRANSPORTE' THEN valor_numerico END) AS DECIMAL(12,2)) AS AUX_TRANSPORTE,
    CAST(max(CASE WHEN cod_parametro = 'PCT_SALUD' THEN valor_numerico END) AS DECIMAL(12,2)) AS PCT_SALUD,
    CAST(max(CASE WHEN cod_parametro = 'PCT_PENSION' THEN valor_numerico END) AS DECIMAL(12,2)) AS PCT_PENSION,
    CAST(max(CASE WHEN cod_parametro = 'PCT_FONDO_SOLIDARIDAD' THEN valor_numerico END) AS DECIMAL(12,2)) AS PCT_FONDO_SOLIDARIDAD,
    CAST(max(CASE WHEN cod_parametro = 'UMBRAL_FONDO_SMLMV' THEN valor_numerico END) AS DECIMAL(12,2)) AS UMBRAL_FONDO_SMLMV,
    CAST(max(CASE WHEN cod_parametro = 'RECARGO_NOCTURNO' THEN valor_numerico END) AS DECIMAL(12,2)) AS RECARGO_NOCTURNO,
    CAST(max(CASE WHEN cod_parametro = 'RECARGO_DOMINICAL' THEN valor_numerico END) AS DECIMAL(12,2)) AS RECARGO_DOMINICAL,
    CAST(max(CASE WHEN cod_parametro = 'RECARGO_NOCT_DOM' THEN valor_numerico END) AS DECIMAL(12,2)) AS RECARGO_NOCT_DOM,
    CAST(max(CASE WHEN cod_parametro = 'RET_SERVICIOS' THEN valor_numerico END) AS DECIMAL(12,2)) AS RET_SERVICIOS,
    CAST(max(CASE WHEN cod_parametro = 'BONO_CLIMA_SMA' THEN valor_numerico END) AS DECIMAL(12,2)) AS BONO_CLIMA_SMA,
    CAST(max(CASE WHEN cod_parametro = 'APORTE_VOL_BOG' THEN valor_numerico END) AS DECIMAL(12,2)) AS APORTE_VOL_BOG
FROM pay_parameters
