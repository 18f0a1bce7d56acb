-- Findings per category, zeros included, and their total.
SELECT category AS anomaly_category,
       (SELECT count(*) FROM findings WHERE category IN (findings.anomaly_category, 'TOTAL'))
           AS anomaly_count
FROM (VALUES ('High Quantity Orders'), ('Negative Stock'), ('Sales Spikes'), ('TOTAL')) c(category)
