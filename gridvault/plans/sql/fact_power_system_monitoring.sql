-- needs: facts
SELECT * FROM fact_power_system_monitoring
