SELECT DISTINCT id FROM (
  SELECT id, status, paid FROM receivables UNION ALL SELECT id, status, paid FROM payables
) WHERE id IS NOT NULL AND (upper(trim(status)) IN ('ACQUITTED', 'PAGO', 'RECEBIDO', 'QUITADO') OR paid > 0)
