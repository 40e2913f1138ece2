WITH numbers AS (
    SELECT {{finite pieces}} AS pieces, {{finite weight_kg}} AS weight_kg, {{finite volume_m3}} AS volume_m3,
           {{finite charges}} AS charges
    FROM shipment_header
)
SELECT 'n' AS statistic, count(COLUMNS(*))::DOUBLE FROM numbers
UNION ALL SELECT 'mean', avg(COLUMNS(*)) FROM numbers
UNION ALL SELECT 'sample_std', stddev_samp(COLUMNS(*)) FROM numbers
UNION ALL SELECT 'smallest', min(COLUMNS(*)) FROM numbers
UNION ALL SELECT 'p25', quantile_cont(COLUMNS(*), 0.25) FROM numbers
UNION ALL SELECT 'p50', quantile_cont(COLUMNS(*), 0.5) FROM numbers
UNION ALL SELECT 'p75', quantile_cont(COLUMNS(*), 0.75) FROM numbers
UNION ALL SELECT 'largest', max(COLUMNS(*)) FROM numbers
