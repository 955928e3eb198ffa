"""Integrity checks of the warehouse's declared constraints.

Parquet enforces no keys, so the declared primary keys, unique keys, foreign
keys and NOT NULL columns (``terminus.sources.schema``) are checked here as
Spark jobs. Each child table is read once for all of its foreign keys, and only
its distinct ids are compared with the parents; key checks are aggregations with map-side combining; all
NOT NULL counts of a table come from one pass over it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terminus.functions.text import variant_key
from terminus.operators.dedupe import distinct_trips
from terminus.operators.keys import max_id
from terminus.operators.lookup import small_side
from terminus.operators.stage import stage
from terminus.sources.schema import (FOREIGN_KEYS, PRIMARY_KEYS, UNIQUE_KEYS, WAREHOUSE_SCHEMAS,
                                     required_columns)
from terminus.sources.tables import Warehouse

WAREHOUSE_TABLES = list(WAREHOUSE_SCHEMAS)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _key_text(cols: list[str]) -> F.Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def _declared_keys() -> list[tuple[str, str, list[str]]]:
    keys = [("primary_key", t, cols) for t, cols in PRIMARY_KEYS.items()]
    keys += [("unique", t, cols) for t, cols in UNIQUE_KEYS]
    return keys


def check_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by more than one row, per declared primary or unique key."""
    parts = []
    for _, table, cols in _declared_keys():
        held = (tables[table].groupBy(*cols).agg(F.count("*").alias("rows"))
                .where(F.col("rows") > 1))
        parts.append(held.select(F.lit(table).alias("table_name"),
                                 F.lit(",".join(cols)).alias("key_columns"),
                                 _key_text(cols).alias("key_value"), "rows"))
    return _union(parts)


def _held_ids(table: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, id, rows) of every id in the given columns, from one pass over the table."""
    ids = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("int").alias("id")) for c in columns])
    return (table.select(F.inline(ids)).where(F.col("id").isNotNull())
            .groupBy("column_name", "id").agg(F.count("*").alias("rows")))


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child ids without a parent row, with how many child rows hold each."""
    columns: dict[str, list[str]] = {}
    for child, col, _, _ in FOREIGN_KEYS:
        columns.setdefault(child, []).append(col)
    held = _union([_held_ids(tables[child], cols).withColumn("child_table", F.lit(child))
                   for child, cols in columns.items()])
    parents = _union([tables[parent].select(F.lit(child).alias("child_table"), F.lit(col).alias("column_name"),
                                            F.col(parent_col).cast("int").alias("id"))
                      for child, col, parent, parent_col in FOREIGN_KEYS])
    return (held.join(small_side(parents), ["child_table", "column_name", "id"], "left_anti")
            .select("child_table", F.col("column_name").alias("child_column"),
                    F.col("id").alias("missing_id"), "rows"))


def _orphan_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, columns, violations) for every foreign key, zero included."""
    def rows_of(child: str, col: str) -> F.Column:
        here = (F.col("child_table") == child) & (F.col("child_column") == col)
        return F.coalesce(F.sum(F.when(here, F.col("rows"))), F.lit(0))

    names = {f"{child}.{col}": (child, col) for child, col, _, _ in FOREIGN_KEYS}
    sums = check_foreign_keys(tables).agg(*[rows_of(*key).alias(name) for name, key in names.items()])
    return sums.select(F.inline(F.array(*[
        F.struct(F.lit(child).alias("table_name"), F.lit(col).alias("columns"),
                 F.col(f"`{name}`").alias("violations")) for name, (child, col) in names.items()])))


def _null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, null_rows) for every required column."""
    parts = []
    by_table: dict[str, list[str]] = {}
    for table, col in required_columns():
        by_table.setdefault(table, []).append(col)
    for table, cols in by_table.items():
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
                          for c in cols])
        parts.append(counts.select(F.lit(table).alias("table_name"), F.inline(pairs)))
    return _union(parts)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Required columns that hold nulls, with how many rows."""
    return _null_counts(tables).where(F.col("null_rows") > 0)


def integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One line per declared constraint with its number of violations."""
    parts = []
    for kind, table, cols in _declared_keys():
        groups = tables[table].groupBy(*cols).agg(F.count("*").alias("n"))
        parts.append(groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("violations"))
                     .select(F.lit(kind).alias("kind"), F.lit(table).alias("table_name"),
                             F.lit(",".join(cols)).alias("columns"), "violations"))
    parts.append(_orphan_counts(tables).withColumn("kind", F.lit("foreign_key")))
    nulls = _null_counts(tables).select(F.lit("not_null").alias("kind"), "table_name",
                                        F.col("column_name").alias("columns"),
                                        F.col("null_rows").alias("violations"))
    parts.append(nulls)
    return _union([p.select("kind", "table_name", "columns",
                            F.col("violations").cast("long")) for p in parts])


def unused_dimension_members(tables: dict[str, DataFrame]) -> DataFrame:
    """Dimension members that no trip refers to."""
    dims = [("terminals", "terminal_id", "terminal_id"), ("companies", "company_id", "company_id"),
            ("cities", "city_id", "origin_city_id"), ("vehicle_classes", "vehicle_class_id", "vehicle_class_id")]
    held = stage(_held_ids(tables["trips"], [trip_col for _, _, trip_col in dims]), "used-members")
    parts = []
    for dim, id_col, trip_col in dims:
        used = held.where(F.col("column_name") == trip_col).select(F.col("id").alias(id_col))
        unused = tables[dim].join(used, id_col, "left_anti")
        parts.append(unused.select(F.lit(dim).alias("dimension"),
                                   F.col(id_col).alias("member_id"), "name"))
    used_cities = held.where(F.col("column_name") == "origin_city_id").select(F.col("id").alias("city_id"))
    used_subs = (tables["cities"].join(used_cities, "city_id", "left_semi")
                 .select("subregion_id").distinct())
    unused = tables["subregions"].join(used_subs, "subregion_id", "left_anti")
    parts.append(unused.select(F.lit("subregions").alias("dimension"),
                               F.col("subregion_id").alias("member_id"), "name"))
    return _union(parts)


def name_variants(tables: dict[str, DataFrame]) -> DataFrame:
    """Members whose names differ only in case, surrounding spaces or Unicode form."""
    parts = []
    for dim in ["terminals", "companies", "subregions", "cities", "vehicle_classes"]:
        sub = F.col("subregion_id") if dim == "cities" else F.lit(None).cast("int")
        parts.append(tables[dim].select(F.lit(dim).alias("dimension"), sub.alias("subregion_id"),
                                        "name"))
    members = _union(parts).withColumn("variant_key", variant_key("name"))
    return (members.groupBy("dimension", "subregion_id", "variant_key")
            .agg(F.count("*").alias("members"), F.array_sort(F.collect_list("name")).alias("names"))
            .where(F.col("members") > 1))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and distinct first-column values of each table."""
    order = ["arrival_lines", "trips", "daily_stats", "terminals", "companies", "subregions",
             "cities", "vehicle_classes"]
    parts = []
    for name in order:
        df = tables[name]
        first = df.columns[0]
        parts.append(df.agg(F.count("*").alias("rows"),
                            F.countDistinct(first).alias("distinct_first"))
                     .select(F.lit(name).alias("table_name"), "rows", "distinct_first"))
    return _union(parts)


def table_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, copies included, and smallest id of each table."""
    return _union([df.agg(F.count("*").alias("rows"), F.min(PRIMARY_KEYS[name][0]).cast("long").alias("smallest_id"))
                   .select(F.lit(name).alias("table_name"), "rows", "smallest_id") for name, df in tables.items()])


def rewrite_distinct_trips(wh: Warehouse) -> None:
    """Rewrite the warehouse's trips with one row per trip id.

    The result replaces the whole table: a new slice, partitioned by day, which
    readers, this job among them, see only once it is committed.
    """
    load_id = wh.next_load_id()
    wh.replace_table("trips", distinct_trips(wh.read_before("trips", load_id)), load_id)
    wh.commit(load_id, unique_trips=True)


def rows_gained(wh: Warehouse, load_ids: list[int]) -> DataFrame:
    """Rows that some loads added to each table, and how many distinct ids among them no other row has."""
    parts = []
    for name in ["terminals", "companies", "subregions", "cities", "vehicle_classes", "trips"]:
        id_col = PRIMARY_KEYS[name][0]
        gained, others = wh.read_slice(name, *load_ids).select(id_col), wh.read_without(name, load_ids).select(id_col)
        # New ids are above the older ones; only those that are not have to be looked up.
        low = gained.where(F.col(id_col) <= max_id(others, id_col)).join(others, id_col, "left_semi")
        count = lambda ids, column: ids.agg(F.count("*").alias("rows_added"), F.count_distinct(id_col).alias(column))
        parts.append(count(gained, "ids").join(count(low, "taken").select("taken")).select(
            F.lit(name).alias("table_name"), "rows_added", (F.col("ids") - F.col("taken")).alias("new_ids")))
    return _union(parts)
