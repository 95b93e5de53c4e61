SELECT table_name, rule, column_name, count(*) AS n_rows
FROM (
  SELECT 'grid_state' AS table_name, r.rule, r.column_name FROM grid_state t, LATERAL (VALUES
    ('state_id_not_null', 'state_id', t.state_id IS NULL),
    ('state_code_not_null', 'state_code', t.state_code IS NULL),
    ('state_name_not_null', 'state_name', t.state_name IS NULL),
    ('state_code_max_length', 'state_code', length(t.state_code) > 10),
    ('state_name_max_length', 'state_name', length(t.state_name) > 50),
    ('control_area_max_length', 'control_area', length(t.control_area) > 50)) r(rule, column_name, bad) WHERE r.bad
  UNION ALL
  SELECT 'occurrence_type', r.rule, r.column_name FROM occurrence_type t, LATERAL (VALUES
    ('occurrence_type_id_not_null', 'occurrence_type_id', t.occurrence_type_id IS NULL),
    ('type_code_not_null', 'type_code', t.type_code IS NULL),
    ('category_not_null', 'category', t.category IS NULL),
    ('severity_level_not_null', 'severity_level', t.severity_level IS NULL),
    ('type_code_max_length', 'type_code', length(t.type_code) > 10),
    ('category_enum', 'category', t.category NOT IN ('Outage', 'Equipment Failure', 'Alarm', 'Emergency')),
    ('subtype_max_length', 'subtype', length(t.subtype) > 50),
    ('severity_level_enum', 'severity_level', t.severity_level NOT IN ('Low', 'Medium', 'High', 'Critical')))
    r(rule, column_name, bad) WHERE r.bad
  UNION ALL
  SELECT 'maintenance_type', r.rule, r.column_name FROM maintenance_type t, LATERAL (VALUES
    ('maintenance_type_id_not_null', 'maintenance_type_id', t.maintenance_type_id IS NULL),
    ('type_code_not_null', 'type_code', t.type_code IS NULL),
    ('category_not_null', 'category', t.category IS NULL),
    ('priority_level_not_null', 'priority_level', t.priority_level IS NULL),
    ('type_code_max_length', 'type_code', length(t.type_code) > 10),
    ('category_enum', 'category', t.category NOT IN ('Preventive', 'Corrective')),
    ('subtype_max_length', 'subtype', length(t.subtype) > 50),
    ('priority_level_enum', 'priority_level', t.priority_level NOT IN ('Low', 'Medium', 'High', 'Urgent')))
    r(rule, column_name, bad) WHERE r.bad
  UNION ALL
  SELECT 'plant', r.rule, r.column_name FROM plant t, LATERAL (VALUES
    ('plant_id_not_null', 'plant_id', t.plant_id IS NULL),
    ('plant_code_not_null', 'plant_code', t.plant_code IS NULL),
    ('plant_name_not_null', 'plant_name', t.plant_name IS NULL),
    ('plant_type_not_null', 'plant_type', t.plant_type IS NULL),
    ('installed_capacity_not_null', 'installed_capacity', t.installed_capacity IS NULL),
    ('state_id_not_null', 'state_id', t.state_id IS NULL),
    ('status_not_null', 'status', t.status IS NULL),
    ('last_updated_not_null', 'last_updated', t.last_updated IS NULL),
    ('plant_code_max_length', 'plant_code', length(t.plant_code) > 20),
    ('plant_name_max_length', 'plant_name', length(t.plant_name) > 100),
    ('operator_name_max_length', 'operator_name', length(t.operator_name) > 100),
    ('plant_type_enum', 'plant_type', t.plant_type NOT IN ('Hydro', 'Thermal', 'Wind', 'Solar', 'Nuclear')),
    ('installed_capacity_positive', 'installed_capacity', t.installed_capacity <= 0),
    ('status_enum', 'status', t.status NOT IN ('Active', 'Decommissioned', 'Under Construction')))
    r(rule, column_name, bad) WHERE r.bad
  UNION ALL
  SELECT 'substation', r.rule, r.column_name FROM substation t, LATERAL (VALUES
    ('substation_id_not_null', 'substation_id', t.substation_id IS NULL),
    ('substation_code_not_null', 'substation_code', t.substation_code IS NULL),
    ('substation_name_not_null', 'substation_name', t.substation_name IS NULL),
    ('voltage_level_kv_not_null', 'voltage_level_kv', t.voltage_level_kv IS NULL),
    ('substation_type_not_null', 'substation_type', t.substation_type IS NULL),
    ('state_id_not_null', 'state_id', t.state_id IS NULL),
    ('status_not_null', 'status', t.status IS NULL),
    ('last_updated_not_null', 'last_updated', t.last_updated IS NULL),
    ('substation_code_max_length', 'substation_code', length(t.substation_code) > 20),
    ('substation_name_max_length', 'substation_name', length(t.substation_name) > 100),
    ('voltage_level_kv_positive', 'voltage_level_kv', t.voltage_level_kv <= 0),
    ('substation_type_enum', 'substation_type', t.substation_type NOT IN ('Step-up', 'Step-down', 'Switching')),
    ('status_enum', 'status', t.status NOT IN ('Active', 'Decommissioned', 'Planned')))
    r(rule, column_name, bad) WHERE r.bad
  UNION ALL
  SELECT 'transmission_line', r.rule, r.column_name FROM transmission_line t, LATERAL (VALUES
    ('line_id_not_null', 'line_id', t.line_id IS NULL),
    ('line_code_not_null', 'line_code', t.line_code IS NULL),
    ('line_name_not_null', 'line_name', t.line_name IS NULL),
    ('voltage_level_kv_not_null', 'voltage_level_kv', t.voltage_level_kv IS NULL),
    ('length_km_not_null', 'length_km', t.length_km IS NULL),
    ('circuit_type_not_null', 'circuit_type', t.circuit_type IS NULL),
    ('origin_substation_id_not_null', 'origin_substation_id', t.origin_substation_id IS NULL),
    ('destination_substation_id_not_null', 'destination_substation_id', t.destination_substation_id IS NULL),
    ('status_not_null', 'status', t.status IS NULL),
    ('last_updated_not_null', 'last_updated', t.last_updated IS NULL),
    ('line_code_max_length', 'line_code', length(t.line_code) > 20),
    ('line_name_max_length', 'line_name', length(t.line_name) > 100),
    ('voltage_level_kv_positive', 'voltage_level_kv', t.voltage_level_kv <= 0),
    ('length_km_positive', 'length_km', t.length_km <= 0),
    ('circuit_type_enum', 'circuit_type', t.circuit_type NOT IN ('AC', 'DC')),
    ('status_enum', 'status', t.status NOT IN ('Active', 'Decommissioned', 'Planned')),
    ('origin_latitude_range', 'origin_latitude', t.origin_latitude NOT BETWEEN -90 AND 90),
    ('origin_longitude_range', 'origin_longitude', t.origin_longitude NOT BETWEEN -180 AND 180),
    ('destination_latitude_range', 'destination_latitude', t.destination_latitude NOT BETWEEN -90 AND 90),
    ('destination_longitude_range', 'destination_longitude', t.destination_longitude NOT BETWEEN -180 AND 180),
    ('midpoint_latitude_range', 'midpoint_latitude', t.midpoint_latitude NOT BETWEEN -90 AND 90),
    ('midpoint_longitude_range', 'midpoint_longitude', t.midpoint_longitude NOT BETWEEN -180 AND 180))
    r(rule, column_name, bad) WHERE r.bad
  UNION ALL
  SELECT 'generation_reading', r.rule, r.column_name FROM generation_reading t, LATERAL (VALUES
    ('reading_id_not_null', 'reading_id', t.reading_id IS NULL),
    ('plant_id_not_null', 'plant_id', t.plant_id IS NULL),
    ('reading_timestamp_not_null', 'reading_timestamp', t.reading_timestamp IS NULL),
    ('generation_output_mw_not_null', 'generation_output_mw', t.generation_output_mw IS NULL),
    ('available_capacity_mw_not_null', 'available_capacity_mw', t.available_capacity_mw IS NULL),
    ('generation_output_mw_non_negative', 'generation_output_mw', t.generation_output_mw < 0),
    ('available_capacity_mw_non_negative', 'available_capacity_mw', t.available_capacity_mw < 0))
    r(rule, column_name, bad) WHERE r.bad
  UNION ALL
  SELECT 'measurement', r.rule, r.column_name FROM measurement t, LATERAL (VALUES
    ('measurement_id_not_null', 'measurement_id', t.measurement_id IS NULL),
    ('asset_type_not_null', 'asset_type', t.asset_type IS NULL),
    ('asset_id_not_null', 'asset_id', t.asset_id IS NULL),
    ('reading_timestamp_not_null', 'reading_timestamp', t.reading_timestamp IS NULL),
    ('asset_type_enum', 'asset_type', t.asset_type NOT IN ('substation', 'transmission_line')),
    ('power_flow_mw_non_negative', 'power_flow_mw', t.power_flow_mw < 0),
    ('losses_mw_non_negative', 'losses_mw', t.losses_mw < 0),
    ('frequency_hz_range', 'frequency_hz', t.frequency_hz NOT BETWEEN 45 AND 65),
    ('voltage_kv_positive', 'voltage_kv', t.voltage_kv <= 0),
    ('system_load_mw_non_negative', 'system_load_mw', t.system_load_mw < 0),
    ('reliability_index_range', 'reliability_index', t.reliability_index NOT BETWEEN 0 AND 1),
    ('substation_flow', 'power_flow_mw',
     t.asset_type = 'substation' AND (t.power_flow_mw IS NOT NULL OR t.losses_mw IS NOT NULL)))
    r(rule, column_name, bad) WHERE r.bad
  UNION ALL
  SELECT 'occurrence', r.rule, r.column_name FROM occurrence t, LATERAL (VALUES
    ('occurrence_id_not_null', 'occurrence_id', t.occurrence_id IS NULL),
    ('ticket_number_not_null', 'ticket_number', t.ticket_number IS NULL),
    ('occurrence_type_id_not_null', 'occurrence_type_id', t.occurrence_type_id IS NULL),
    ('start_datetime_not_null', 'start_datetime', t.start_datetime IS NULL),
    ('resolved_flag_not_null', 'resolved_flag', t.resolved_flag IS NULL),
    ('last_updated_not_null', 'last_updated', t.last_updated IS NULL),
    ('ticket_number_max_length', 'ticket_number', length(t.ticket_number) > 20),
    ('affected_load_mw_non_negative', 'affected_load_mw', t.affected_load_mw < 0),
    ('customers_affected_non_negative', 'customers_affected', t.customers_affected < 0),
    ('asset_type_enum', 'assets.asset_type',
     len(list_filter(coalesce(t.assets, []), lambda a: a.asset_type NOT IN ('plant', 'substation', 'transmission_line'))) > 0))
    r(rule, column_name, bad) WHERE r.bad
  UNION ALL
  SELECT 'work_order', r.rule, r.column_name FROM work_order t, LATERAL (VALUES
    ('work_order_id_not_null', 'work_order_id', t.work_order_id IS NULL),
    ('order_number_not_null', 'order_number', t.order_number IS NULL),
    ('maintenance_type_id_not_null', 'maintenance_type_id', t.maintenance_type_id IS NULL),
    ('overdue_flag_not_null', 'overdue_flag', t.overdue_flag IS NULL),
    ('last_updated_not_null', 'last_updated', t.last_updated IS NULL),
    ('order_number_max_length', 'order_number', length(t.order_number) > 20),
    ('planned_duration_hours_positive', 'planned_duration_hours', t.planned_duration_hours <= 0),
    ('actual_duration_hours_non_negative', 'actual_duration_hours', t.actual_duration_hours < 0),
    ('cost_non_negative', 'cost', t.cost < 0),
    ('asset_availability_pct_range', 'asset_availability_pct', t.asset_availability_pct NOT BETWEEN 0 AND 100),
    ('asset_type_enum', 'assets.asset_type',
     len(list_filter(coalesce(t.assets, []), lambda a: a.asset_type NOT IN ('plant', 'substation', 'transmission_line'))) > 0))
    r(rule, column_name, bad) WHERE r.bad
  UNION ALL
  SELECT 'asset_status', r.rule, r.column_name FROM asset_status t, LATERAL (VALUES
    ('snapshot_date_not_null', 'snapshot_date', t.snapshot_date IS NULL),
    ('asset_type_not_null', 'asset_type', t.asset_type IS NULL),
    ('asset_id_not_null', 'asset_id', t.asset_id IS NULL),
    ('in_operation_flag_not_null', 'in_operation_flag', t.in_operation_flag IS NULL),
    ('asset_type_enum', 'asset_type', t.asset_type NOT IN ('plant', 'substation', 'transmission_line')),
    ('availability_pct_range', 'availability_pct', t.availability_pct NOT BETWEEN 0 AND 100))
    r(rule, column_name, bad) WHERE r.bad)
GROUP BY ALL
