-- with: spelling_families
SELECT * FROM spelling_families
