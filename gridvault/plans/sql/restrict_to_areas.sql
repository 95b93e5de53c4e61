-- needs: facts
SELECT sk_date, sk_time_of_day, sk_power_plant, sk_state, generation_output_mw, available_capacity_mw,
       capacity_factor_pct
FROM fact_energy_generation
WHERE sk_state IN (SELECT sk_state FROM dim_state WHERE control_area IN ('Southern Area'))
