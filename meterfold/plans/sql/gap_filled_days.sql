-- with: filled_gas_days
SELECT * FROM filled_gas_days
