-- with: loaded_gas, april_windows
SELECT * FROM loaded_gas
JOIN april_windows ON measured_at > opens_at AND measured_at <= closes_at
WHERE granularity = 'month' OR measured_at = closes_at
