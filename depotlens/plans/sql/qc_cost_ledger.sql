-- Normal postings on account prefix 6277 and cost units QC01-QC12, debit and credit split.
SELECT DISTINCT entry_id, entry_date, trim(account) AS account, upper(trim(cost_unit)) AS cost_unit,
       upper(trim(cost_center)) AS cost_center, document,
       CAST(CASE WHEN amount >= 0 THEN amount ELSE 0 END AS DECIMAL(18,4)) AS debit,
       CAST(CASE WHEN amount < 0 THEN amount ELSE 0 END AS DECIMAL(18,4)) AS credit
FROM ledger_entries
WHERE entry_type = 'N' AND trim(account) LIKE '6277%'
  AND upper(trim(cost_unit)) IN ('QC01', 'QC02', 'QC03', 'QC04', 'QC05', 'QC06', 'QC07', 'QC08', 'QC09', 'QC10', 'QC11', 'QC12')
