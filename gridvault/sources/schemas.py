"""Declared schemas of the operational extracts.

Schemas are fixed, never inferred: readers apply them so that a file with a drifted type fails at
the scan instead of deep inside a load.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


TS = TimestampNTZType()
ASSET_LIST = ArrayType(_s(("asset_type", StringType()), ("asset_id", LongType())))

SOURCE_SCHEMAS: dict[str, StructType] = {
    "grid_state": _s(("state_id", LongType()), ("state_code", StringType()), ("state_name", StringType()),
                     ("control_area", StringType())),
    "occurrence_type": _s(("occurrence_type_id", LongType()), ("type_code", StringType()),
                          ("category", StringType()), ("subtype", StringType()),
                          ("severity_level", StringType())),
    "maintenance_type": _s(("maintenance_type_id", LongType()), ("type_code", StringType()),
                           ("category", StringType()), ("subtype", StringType()),
                           ("priority_level", StringType())),
    "plant": _s(("plant_id", LongType()), ("plant_code", StringType()), ("plant_name", StringType()),
                ("plant_type", StringType()), ("installed_capacity", DecimalType(10, 2)),
                ("commissioning_date", DateType()), ("operator_name", StringType()),
                ("state_id", LongType()), ("status", StringType()), ("last_updated", TS),
                ("extracted_at", TS)),
    "substation": _s(("substation_id", LongType()), ("substation_code", StringType()),
                     ("substation_name", StringType()), ("voltage_level_kv", DecimalType(6, 1)),
                     ("substation_type", StringType()), ("state_id", LongType()), ("status", StringType()),
                     ("last_updated", TS), ("extracted_at", TS)),
    "transmission_line": _s(("line_id", LongType()), ("line_code", StringType()), ("line_name", StringType()),
                            ("voltage_level_kv", DecimalType(6, 1)), ("length_km", DecimalType(8, 2)),
                            ("circuit_type", StringType()), ("origin_substation_id", LongType()),
                            ("destination_substation_id", LongType()), ("status", StringType()),
                            ("last_updated", TS),
                            ("origin_latitude", DecimalType(9, 6)), ("origin_longitude", DecimalType(9, 6)),
                            ("destination_latitude", DecimalType(9, 6)),
                            ("destination_longitude", DecimalType(9, 6)),
                            ("midpoint_latitude", DecimalType(9, 6)), ("midpoint_longitude", DecimalType(9, 6)),
                            ("extracted_at", TS)),
    "generation_reading": _s(("reading_id", LongType()), ("plant_id", LongType()), ("reading_timestamp", TS),
                             ("generation_output_mw", DecimalType(10, 2)),
                             ("available_capacity_mw", DecimalType(10, 2)), ("received_at", TS)),
    "measurement": _s(("measurement_id", LongType()), ("asset_type", StringType()), ("asset_id", LongType()),
                      ("reading_timestamp", TS), ("power_flow_mw", DecimalType(10, 2)),
                      ("losses_mw", DecimalType(10, 2)), ("frequency_hz", DecimalType(6, 2)),
                      ("voltage_kv", DecimalType(6, 1)), ("system_load_mw", DecimalType(10, 2)),
                      ("reliability_index", DecimalType(6, 4)), ("received_at", TS)),
    "occurrence": _s(("occurrence_id", LongType()), ("ticket_number", StringType()),
                     ("occurrence_type_id", LongType()), ("start_datetime", TS), ("end_datetime", TS),
                     ("resolved_flag", BooleanType()), ("affected_load_mw", DecimalType(10, 2)),
                     ("customers_affected", IntegerType()), ("last_updated", TS), ("extracted_at", TS),
                     ("assets", ASSET_LIST)),
    "work_order": _s(("work_order_id", LongType()), ("order_number", StringType()),
                     ("maintenance_type_id", LongType()), ("scheduled_date", DateType()),
                     ("planned_duration_hours", DecimalType(6, 2)), ("actual_duration_hours", DecimalType(6, 2)),
                     ("cost", DecimalType(12, 2)), ("overdue_flag", BooleanType()),
                     ("asset_availability_pct", DecimalType(5, 2)), ("last_updated", TS), ("extracted_at", TS),
                     ("assets", ASSET_LIST)),
    "asset_status": _s(("snapshot_date", DateType()), ("asset_type", StringType()), ("asset_id", LongType()),
                       ("availability_pct", DecimalType(5, 2)), ("in_operation_flag", BooleanType()),
                       ("received_at", TS)),
    "line_rating": _s(("rating_id", LongType()), ("line_id", LongType()), ("valid_from", DateType()),
                      ("thermal_limit_mw", DecimalType(10, 2)), ("issued_at", TS)),
}

SOURCE_TABLES = tuple(SOURCE_SCHEMAS)
