-- The current and the delivered municipal sheet, one on top of the other.
SELECT *, 'kept' AS origem FROM silver_metas_municipios
UNION ALL
SELECT *, 'delivery' FROM delivered_sheet
