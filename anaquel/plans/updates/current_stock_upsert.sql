SELECT *, (max(fec_snapshot) OVER () - fec_snapshot)::INTEGER AS age_days
FROM daily_readings
QUALIFY fec_snapshot = max(fec_snapshot) OVER (PARTITION BY art_id, id_tienda)
