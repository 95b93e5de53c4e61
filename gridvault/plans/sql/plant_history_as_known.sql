SELECT plant_code, start_date, end_date, installed_capacity_mw, operator_name, status, min(m) AS known_from,
       (SELECT min(p.extracted_at) FROM plant p WHERE p.plant_code = i.plant_code AND p.extracted_at > max(i.m)) AS known_to
FROM (
  SELECT *, n - row_number() OVER (PARTITION BY plant_code, start_date, end_date, installed_capacity_mw, operator_name, status
                                   ORDER BY n) AS island
  FROM (
    SELECT plant_code, m, n, d AS start_date, lead(d) OVER (PARTITION BY plant_code, m ORDER BY d) AS end_date,
           installed_capacity AS installed_capacity_mw, operator_name, status
    FROM (
      SELECT *, lag(row(installed_capacity, operator_name, status)) OVER w AS before, row_number() OVER w AS k
      FROM (
        SELECT a.plant_code, a.m, a.n, CAST(p.last_updated AS DATE) AS d, p.installed_capacity, p.operator_name, p.status
        FROM (SELECT plant_code, extracted_at AS m, row_number() OVER (PARTITION BY plant_code ORDER BY extracted_at) AS n
              FROM (SELECT DISTINCT plant_code, extracted_at FROM plant)) a
        JOIN plant p ON p.plant_code = a.plant_code AND p.extracted_at <= a.m
        QUALIFY row_number() OVER (PARTITION BY a.plant_code, a.m, d ORDER BY p.last_updated DESC, p.extracted_at DESC) = 1)
      WINDOW w AS (PARTITION BY plant_code, m ORDER BY d))
    WHERE k = 1 OR before IS DISTINCT FROM row(installed_capacity, operator_name, status))) i
GROUP BY plant_code, start_date, end_date, installed_capacity_mw, operator_name, status, island
