-- needs: readings
SELECT * FROM gen_sat
