"""Dimension maintenance: new members from the feed and name-to-id resolution.

Names compare byte for byte: no trimming, case folding or Unicode
normalisation, so ``'BUS'`` and ``'Bus'`` are different members. A city is a
name within a subregion; the same name in two subregions is two members.
Existing members always keep their ids; new members get ids above the
current maximum.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terminus.functions.tokens import without_tokens
from terminus.operators.keys import max_id
from terminus.operators.lookup import bounded, small_side
from terminus.operators.ordering import positions
from terminus.operators.stage import stage
from terminus.plans.feed import usable_name
from terminus.sources.schema import DIMENSIONS
from terminus.sources.tables import Warehouse

FLAT_DIMENSIONS = ["terminals", "companies", "subregions", "vehicle_classes"]
ALL_DIMENSIONS = ["terminals", "companies", "subregions", "cities", "vehicle_classes"]


MEMBERS = "dim string, name string, subregion_id int, id int"


def candidates(lines: DataFrame, tables: list[str] = ALL_DIMENSIONS) -> DataFrame:
    """Distinct usable names of ``lines`` per dimension: dim, name and, for cities, the subregion's name.

    One pass over the lines collects those of every dimension, and the result is written once.
    """
    entries = []
    for table in tables:
        _, field = DIMENSIONS[table]
        home, ok = F.lit(None).cast("string"), usable_name(field)
        if table == "cities":
            home, ok = F.col("subregion"), ok & usable_name("subregion")
        entries.append(F.struct(F.lit(table).alias("dim"), F.col(field).alias("name"), home.alias("subregion"), ok.alias("ok")))
    return stage(lines.select(F.inline(F.array(*entries))).where(F.col("ok"))
                 .select("dim", "name", "subregion").distinct(), "dimension-candidates")


def members(dims: dict[str, DataFrame]) -> DataFrame:
    """All members of some dimensions in one table: dim, name, subregion_id (cities only) and id."""
    return reduce(DataFrame.unionByName, [
        dim.select(F.lit(table).alias("dim"), "name",
                   (F.col("subregion_id") if table == "cities" else F.lit(None)).cast("int").alias("subregion_id"),
                   F.col(DIMENSIONS[table][0]).cast("int").alias("id")) for table, dim in dims.items()])


def missing_members(names: DataFrame, dims: dict[str, DataFrame], reserved: DataFrame | None = None) -> DataFrame:
    """Members (dim, name, subregion_id, id) that ``dims`` lack among the candidate ``names``.

    Subregions come before cities. New members are numbered above the largest id,
    in byte order of their names, all together, so a load costs a handful of jobs however many
    dimensions it feeds. ``reserved`` holds members whose ids other unfinished
    loads have reserved; a name found there keeps that id.
    """
    stored = members(dims)
    stats = {r["dim"]: (r["rows"], r["top"]) for r in
             (stored if reserved is None else stored.unionByName(reserved)).groupBy("dim").agg(
                 F.count("*").alias("rows"), F.max("id").alias("top")).collect()}
    base_of = F.create_map(*[x for t in ALL_DIMENSIONS for x in (F.lit(t), F.lit(int((stats.get(t) or (0, 0))[1] or 0)))])
    known_rows, name_rows = sum(int(v[0]) for v in stats.values()), names.count()
    key = ["dim", "name", "subregion_id"]

    def lacking(wanted: DataFrame, order: list[str], purpose: str) -> DataFrame:
        same = lambda a, b: ((a["dim"] == b["dim"]) & (a["name"] == b["name"]) & a["subregion_id"].eqNullSafe(b["subregion_id"]))
        known = bounded(stored.select(*key), known_rows)
        wanted, held = wanted.join(known, same(wanted, known), "left_anti"), None
        if reserved is not None:
            wanted = stage(wanted, "wanted-members")
            held = reserved.join(wanted, same(reserved, wanted), "left_semi").select(*key, "id")
            wanted = wanted.join(held, same(wanted, held), "left_anti")
        fresh = positions(wanted, [F.col(c) for c in order], "_place", groups=["dim"])
        fresh = fresh.select(*key, (base_of[F.col("dim")] + F.col("_place")).cast("int").alias("id"))
        return stage(fresh if held is None else fresh.unionByName(held), purpose)

    flat = lacking(names.where("dim <> 'cities'").select("dim", "name", F.lit(None).cast("int").alias("subregion_id")),
                   ["name"], "new-flat-members")
    homes = (stored.unionByName(flat).where("dim = 'subregions'")
             .select(F.col("name").alias("subregion"), F.col("id").alias("subregion_id")))
    pairs = names.where("dim = 'cities'").join(bounded(homes, known_rows + name_rows), "subregion").select(*key)
    return flat.unionByName(lacking(pairs, ["name", "subregion_id"], "new-cities"))


def by_table(found: DataFrame, tables: list[str] = ALL_DIMENSIONS) -> dict[str, DataFrame]:
    """Members in one table parted into rows of each dimension."""
    return {t: found.where(F.col("dim") == t).select(
        F.col("id").alias(DIMENSIONS[t][0]), "name", *(["subregion_id"] if t == "cities" else [])) for t in tables}


def reserve_members(wh: Warehouse, load_id: int, names: DataFrame, trip_ids: int = 0,
                    keep: bool = True) -> tuple[dict[str, DataFrame], dict[str, DataFrame], int]:
    """Give ids to the members that a warehouse lacks and set aside ``trip_ids`` trip ids.

    Loads that run at the same time never give an id twice, nor two ids to one
    name. Returns the new members and all dimensions with them, by table, and
    the trip id before the first one set aside. Without ``keep`` the ids are those a
    load would get now, but nothing is reserved.
    """
    found = {}

    def ids(others: list[dict]) -> dict:
        held = [o["members"] for o in others if "members" in o]
        # Members read after the notes: what was committed in between is stored and reserved alike.
        dims = {t: wh.read(t) for t in ALL_DIMENSIONS}
        new = missing_members(names, dims, wh.spark.read.schema(MEMBERS).parquet(*held).distinct() if held else None)
        path = f"{wh.path('_reserved_members')}/{load_id}-{len(found)}-{uuid.uuid4().hex[:8]}"
        new.coalesce(1).write.parquet(path)
        new = wh.spark.read.schema(MEMBERS).parquet(path)
        stored = wh.largest_trip_id()
        base = max([max_id(wh.read("trips"), "trip_id") if stored is None and trip_ids else stored or 0,
                    *[o["trip_ids_to"] for o in others if "trip_ids_to" in o]])
        found.update(dims=dims, new=by_table(new), base=base)
        return {"members": path} | ({"trip_ids_to": base + trip_ids} if trip_ids else {})

    wh.reserve(load_id, ids, keep)
    return found["new"], {t: found["dims"][t].unionByName(found["new"][t]) for t in ALL_DIMENSIONS}, found["base"]


def build_dimensions(wh: Warehouse, lines: DataFrame, tables: list[str]) -> None:
    """Append to some dimensions every usable name of ``lines`` that they lack."""
    load_id = wh.next_load_id()
    new, _, _ = reserve_members(wh, load_id, candidates(lines, tables))
    for table in tables:
        wh.write_slice(table, new[table], load_id)
    wh.commit(load_id)


def with_names(cities: DataFrame, subregions: DataFrame) -> DataFrame:
    """Cities with their subregion's name, as ``subregion``."""
    return cities.join(small_side(subregions.select("subregion_id",
                                                    F.col("name").alias("subregion"))),
                       "subregion_id", "left").select("city_id", "name", "subregion_id",
                                                      "subregion")


def _one_id_per_name(dim: DataFrame, id_col: str, keys: list[str]) -> DataFrame:
    """Guard against a name held twice: keep the smallest id, so lookups never
    multiply rows."""
    return dim.groupBy(*keys).agg(F.min(id_col).alias(id_col))


def resolve_ids(lines: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Lines plus the ids of the members their names match exactly.

    Adds terminal_id, company_id, subregion_id, vehicle_class_id and
    origin_city_id (by name within the resolved subregion); null where a name
    is missing or unknown. Every dimension is joined by broadcast after the
    five are counted together in one pass.
    """
    sizes = None
    for table in FLAT_DIMENSIONS + ["cities"]:
        part = dims[table].select(F.lit(1).alias("_one"))
        sizes = part if sizes is None else sizes.unionByName(part)
    rows = sizes.count()
    out = lines
    for table in FLAT_DIMENSIONS:
        id_col, field = DIMENSIONS[table]
        dim = _one_id_per_name(dims[table], id_col, ["name"]).withColumnRenamed("name", "_name")
        out = (out.join(bounded(dim, rows), without_tokens(field) == F.col("_name"), "left")
               .drop("_name"))
    cities = (_one_id_per_name(dims["cities"], "city_id", ["name", "subregion_id"])
              .select(F.col("name").alias("_city"), F.col("subregion_id").alias("_sub"),
                      F.col("city_id").alias("origin_city_id")))
    out = out.join(bounded(cities, rows),
                   (without_tokens("origin_city") == F.col("_city"))
                   & (F.col("subregion_id") == F.col("_sub")), "left")
    return out.drop("_city", "_sub")


def new_dimension_members(lines: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Members the next load would add, with the number of lines carrying each."""
    flat = [("terminals", "terminal"), ("companies", "company"),
            ("subregions", "subregion"), ("vehicle_classes", "vehicle_class")]
    no_subregion = F.lit(None).cast("string").alias("subregion")
    # A line names up to five members, which one pass over the feed counts together.
    named = [F.when(usable_name(field), F.struct(F.lit(dim_name).alias("dimension"),
                                                 F.col(field).alias("name"), no_subregion))
             for dim_name, field in ((dim_name, DIMENSIONS[table][1]) for table, dim_name in flat)]
    named.append(F.when(usable_name("origin_city") & usable_name("subregion"),
                        F.struct(F.lit("city").alias("dimension"), F.col("origin_city").alias("name"), "subregion")))
    counted = (lines.select(F.inline(F.filter(F.array(*named), lambda member: member.isNotNull())))
               .groupBy("dimension", "name", "subregion").agg(F.count("*").alias("lines")))
    known = (with_names(dims["cities"], dims["subregions"]).where(F.col("subregion").isNotNull())
             .select(F.lit("city").alias("dimension"), "name", "subregion"))
    for table, dim_name in flat:
        known = known.unionByName(dims[table].select(F.lit(dim_name).alias("dimension"), "name", no_subregion))
    a, b = counted.alias("a"), small_side(known).alias("b")
    same = ((F.col("a.dimension") == F.col("b.dimension")) & (F.col("a.name") == F.col("b.name"))
            & F.col("a.subregion").eqNullSafe(F.col("b.subregion")))
    return a.join(b, same, "left_anti").select("dimension", "name", "subregion", "lines")
