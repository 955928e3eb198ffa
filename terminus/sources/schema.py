"""Declared schemas and constraints of the feed and the warehouse.

Parquet cannot enforce keys, NOT NULL or VARCHAR lengths, so the constraints are
kept here as data and checked by ``terminus.plans.quality``.
"""

from __future__ import annotations

from pyspark.sql import types as T

ARRIVAL_LINES = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("received_at", T.TimestampNTZType(), False),
    T.StructField("terminal", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("origin_city", T.StringType()),
    T.StructField("subregion", T.StringType()),
    T.StructField("vehicle_class", T.StringType()),
    T.StructField("departed_at", T.StringType()),
    T.StructField("arrived_at", T.StringType()),
    T.StructField("passengers", T.StringType()),
])

# The eight content fields of a delivered line, in file order.
CONTENT_FIELDS = ["terminal", "company", "origin_city", "subregion", "vehicle_class",
                  "departed_at", "arrived_at", "passengers"]
NAME_FIELDS = ["terminal", "company", "origin_city", "subregion", "vehicle_class"]
TIME_FIELDS = ["departed_at", "arrived_at"]

# Declared VARCHAR lengths of the dimension names, by feed column.
NAME_LIMITS = {"terminal": 100, "company": 255, "origin_city": 100,
               "subregion": 100, "vehicle_class": 100}

TERMINALS = T.StructType([T.StructField("terminal_id", T.IntegerType(), False),
                          T.StructField("name", T.StringType(), False)])
COMPANIES = T.StructType([T.StructField("company_id", T.IntegerType(), False),
                          T.StructField("name", T.StringType(), False)])
SUBREGIONS = T.StructType([T.StructField("subregion_id", T.IntegerType(), False),
                           T.StructField("name", T.StringType(), False)])
CITIES = T.StructType([T.StructField("city_id", T.IntegerType(), False),
                       T.StructField("name", T.StringType(), False),
                       T.StructField("subregion_id", T.IntegerType(), False)])
VEHICLE_CLASSES = T.StructType([T.StructField("vehicle_class_id", T.IntegerType(), False),
                                T.StructField("name", T.StringType(), False)])
TRIPS = T.StructType([
    T.StructField("trip_id", T.LongType(), False),
    T.StructField("terminal_id", T.IntegerType(), False),
    T.StructField("company_id", T.IntegerType(), False),
    T.StructField("origin_city_id", T.IntegerType(), False),
    T.StructField("vehicle_class_id", T.IntegerType(), False),
    T.StructField("departed_at", T.TimestampNTZType(), False),
    T.StructField("arrived_at", T.TimestampNTZType(), False),
    T.StructField("passengers", T.IntegerType(), False),
    T.StructField("arrival_date", T.DateType(), False),
])
DAILY_STATS = T.StructType([
    T.StructField("stat_id", T.IntegerType(), False),
    T.StructField("arrival_date", T.DateType(), False),
    T.StructField("terminal_id", T.IntegerType(), False),
    T.StructField("company_id", T.IntegerType(), False),
    T.StructField("total_trips", T.IntegerType(), False),
    T.StructField("total_passengers", T.IntegerType(), False),
    T.StructField("avg_minutes", T.IntegerType(), True),
    T.StructField("updated_at", T.TimestampNTZType(), False),
])

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "terminals": TERMINALS,
    "companies": COMPANIES,
    "subregions": SUBREGIONS,
    "cities": CITIES,
    "vehicle_classes": VEHICLE_CLASSES,
    "trips": TRIPS,
    "daily_stats": DAILY_STATS,
}
FEED_SCHEMAS: dict[str, T.StructType] = {"arrival_lines": ARRIVAL_LINES}
ALL_SCHEMAS = {**FEED_SCHEMAS, **WAREHOUSE_SCHEMAS}

# Tables stored partitioned by day in a written warehouse.
PARTITION_COLUMNS = {"trips": ["arrival_date"], "daily_stats": ["arrival_date"]}

# The five dimensions: table, id column, feed column that names a member.
DIMENSIONS = {
    "terminals": ("terminal_id", "terminal"),
    "companies": ("company_id", "company"),
    "subregions": ("subregion_id", "subregion"),
    "cities": ("city_id", "origin_city"),
    "vehicle_classes": ("vehicle_class_id", "vehicle_class"),
}

# Declared primary keys, one per table.
PRIMARY_KEYS: dict[str, list[str]] = {
    "terminals": ["terminal_id"],
    "companies": ["company_id"],
    "subregions": ["subregion_id"],
    "cities": ["city_id"],
    "vehicle_classes": ["vehicle_class_id"],
    "trips": ["trip_id"],
    "daily_stats": ["stat_id"],
}
# Declared unique keys besides the primary keys.
UNIQUE_KEYS: list[tuple[str, list[str]]] = [
    ("terminals", ["name"]),
    ("companies", ["name"]),
    ("subregions", ["name"]),
    ("cities", ["name", "subregion_id"]),
    ("vehicle_classes", ["name"]),
    ("daily_stats", ["arrival_date", "terminal_id", "company_id"]),
]
# Declared foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("cities", "subregion_id", "subregions", "subregion_id"),
    ("trips", "terminal_id", "terminals", "terminal_id"),
    ("trips", "company_id", "companies", "company_id"),
    ("trips", "origin_city_id", "cities", "city_id"),
    ("trips", "vehicle_class_id", "vehicle_classes", "vehicle_class_id"),
    ("daily_stats", "terminal_id", "terminals", "terminal_id"),
    ("daily_stats", "company_id", "companies", "company_id"),
]


def required_columns() -> list[tuple[str, str]]:
    """Every (table, column) declared NOT NULL, in table then column order."""
    out = []
    for table, schema in WAREHOUSE_SCHEMAS.items():
        for field in schema.fields:
            if not field.nullable:
                out.append((table, field.name))
    return out
