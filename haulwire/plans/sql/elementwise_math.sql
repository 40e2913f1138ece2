SELECT pk_order_no, nullif(CASE WHEN v = 0 THEN sign(w) * 'inf'::DOUBLE ELSE w / v END, 'nan'::DOUBLE) AS density,
       floor(charges * 0.01)::BIGINT AS hundreds, (charges - 100 * hundreds)::DECIMAL(12, 2) AS remainder,
       round_even(charges, 0)::BIGINT AS rounded, trunc(charges)::BIGINT AS truncated,
       CASE WHEN 1 + w > 0 THEN ln(1 + w) END AS log_weight, cbrt(v) AS edge_m,
       CASE WHEN w >= 167 * v THEN w WHEN w < 167 * v THEN 167 * v END AS strict_max, greatest(w, 167 * v) AS lenient_max,
       gcd(pieces, 12)::INT AS pieces_gcd, xor(pieces, 5) AS pieces_xor,
       if(pieces < 0, '-', '') || bin(abs(pieces::BIGINT)) AS pieces_binary
FROM (
    SELECT *, if(isnan(weight_kg), NULL, weight_kg) AS w, if(isnan(volume_m3), NULL, volume_m3) AS v
    FROM shipment_header
)
