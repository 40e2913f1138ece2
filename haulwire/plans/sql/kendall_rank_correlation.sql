WITH used AS (FROM shipment_header WHERE isfinite(weight_kg) AND charges IS NOT NULL)
SELECT service_level, count(*) FILTER (a.pk_order_no = b.pk_order_no) AS n,
       count(*) FILTER (a.weight_kg < b.weight_kg AND a.charges < b.charges) AS concordant,
       count(*) FILTER (a.weight_kg < b.weight_kg AND a.charges > b.charges) AS discordant,
       (concordant - discordant) / nullif(
           sqrt(count(*) FILTER (a.weight_kg < b.weight_kg)) * sqrt(count(*) FILTER (a.charges < b.charges)), 0) AS tau_b
FROM used a JOIN used b USING (service_level)
GROUP BY service_level
