-- Facts with amounts that add up exactly.
SELECT * REPLACE (sales::DECIMAL(18, 6) AS sales, profit::DECIMAL(18, 6) AS profit)
FROM stored_facts
