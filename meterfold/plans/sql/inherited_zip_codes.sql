-- with: gas_ancestors, zip_tags
WITH own AS (
    SELECT source_id AS donor_id, min(zip_code) AS zip_code FROM zip_tags
    WHERE channel = 'GDT' AND zip_code <> '' GROUP BY ALL
), nearest AS (
    SELECT * FROM gas_ancestors JOIN own ON donor_id = ancestor_id
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY hops, donor_id) = 1
)
SELECT source_id, zip_code, donor_id, hops
FROM (SELECT source_id FROM gas_links EXCEPT SELECT donor_id FROM own)
LEFT JOIN nearest USING (source_id)
