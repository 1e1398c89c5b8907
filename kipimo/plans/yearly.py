"""Loads that add to a warehouse: new reporting years, new segments, and taking a load back.

Dimensions grow before the facts. A row that a dimension has already keeps its id,
so that stored facts go on pointing at the right one; facts get ids that continue
after the stored ones. A load has a name, and a load of a name that is stored
already adds nothing.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kipimo.operators.series import append_identity
from kipimo.plans import clean, star
from kipimo.plans.loads import APPEND_CUTOFF
from kipimo.session import table_path
from kipimo.sources.store import Store
from kipimo.sources.warehouse import FACTS, LOAD_ORDER, SPECS, load_into

NEW_YEAR = 2024


def grown_dimension(stored: DataFrame | None, rows: DataFrame, key: str, id_col: str | None = None) -> DataFrame:
    """A dimension's stored rows and the rows whose key is new, which get the next ids if it has any."""
    new = rows.where(F.col(key).isNotNull())
    if stored is not None:
        new = new.join(stored.select(key), key, "left_anti")
    if id_col:
        new = append_identity(new.drop(id_col), stored, id_col, [key])
    return new if stored is None else stored.unionByName(new)


def grown_segments(stored: DataFrame | None, facts: DataFrame | None, segments: DataFrame) -> DataFrame:
    """The segment dimension after a load: old ids stay, attributes follow from all segment rows."""
    attributes = ["segment", "category", "primary_barrier"]
    rows = segments.select(attributes)
    every = rows if facts is None else rows.unionByName(facts.select(attributes))
    ids = grown_dimension(None if stored is None else stored.select("segment_id", "segment"), rows.select("segment").distinct(), "segment", "segment_id")
    return ids.join(star.segment_attributes(every), "segment")


def append_load(store: Store, load: str, cleaned: dict[str, DataFrame]) -> None:
    """Add cleaned rows, by the short names of the cleaned tables, to all tables that they belong to.

    Counties come with their agents. Missing values outside the keys are loaded.
    """
    if store.holds_load(load):
        return
    state, tables = store.state(), {}
    stored = lambda name: store.read(name, state)
    if "monthly" in cleaned:
        dates = star.dim_date_table(cleaned["monthly"])
        tables["dim_date"] = grown_dimension(stored("dim_date"), dates, "date_id")
        tables["fact_mobile_transactions"] = star.mobile_transaction_rows(clean.latest_returns(cleaned["monthly"]), dates)
    if "county" in cleaned:
        tables["dim_county"] = grown_dimension(stored("dim_county"), star.dim_county_table(cleaned["county"]), "county_id")
        regions = cleaned["county"].select(F.col("region").alias("region_name")).distinct()
        tables["dim_region"] = grown_dimension(stored("dim_region"), regions, "region_name", "region_id")
        tables["fact_county_inclusion"] = star.county_inclusion_rows(cleaned["county"], cleaned["agents"])
    if "demographics" in cleaned:
        tables["dim_demographic"] = grown_segments(stored("dim_demographic"), stored("fact_demographic_exclusion"), cleaned["demographics"])
        tables["fact_demographic_exclusion"] = star.demographic_exclusion_rows(cleaned["demographics"], tables["dim_demographic"])
    if "kpis" in cleaned:
        tables["fact_annual_kpis"] = star.annual_kpi_rows(cleaned["kpis"])
    if "survey" in cleaned:
        tables["fact_finaccess_trends"] = star.finaccess_trend_rows(cleaned["survey"], stored("fact_finaccess_trends"))
    dimensions = [name for name in tables if SPECS[name].kind == "dimension"]
    report, number = load_into(store, tables, "append", allow_missing=True, load=load, whole=dimensions)
    failed = [f"{name}: {error}" for name, _, _, error in report if error]
    if failed:
        store.restore(number - 1, f"undo {load}")
        raise ValueError("; ".join(failed))


def fact_growth(store: Store, load: str) -> list[tuple[str, int, int, int | None, int | None]]:
    """Per fact table: its name, rows before a load, rows the load added, and the smallest and largest id it gave."""
    number = store.loads().where(F.col("load") == load).agg(F.min("number")).first()[0]
    before, after, report = store.state(number - 1) if number > 1 else {}, store.state(number), []
    for name in FACTS:
        old, key = store.read(name, before), SPECS[name].key[0]
        added = store.read(name, after, set(after.get(name, {})) - set(before.get(name, {})))
        given = added.agg(F.count("*"), F.min(key), F.max(key)).first() if added is not None else (0, None, None)
        report.append((name, old.count() if old is not None else 0, *given))
    return report


def append_reporting_year(spark: SparkSession, tables_dir: str, year: int = NEW_YEAR) -> DataFrame:
    """Load an empty warehouse with all earlier years, then add a year with its county and segment rows.

    Returns per fact table and load the rows before and added and the ids given.
    """
    store = Store(spark, table_path(spark, f"yearly/{uuid.uuid4().hex}"))
    cleaned = {short: build(spark, tables_dir) for short, (_, build) in clean.CLEAN_TABLES.items()}
    years = {"monthly": "year", "kpis": "year", "survey": "survey_year"}
    append_load(store, "earlier years", {name: cleaned[name].where(F.col(c) < year) for name, c in years.items()})
    append_load(store, str(year), cleaned | {name: cleaned[name].where(F.col(c) >= year) for name, c in years.items()})
    rows = [(name, n, *rest) for n, load in ((1, "earlier years"), (2, str(year))) for name, *rest in fact_growth(store, load)]
    return spark.createDataFrame(rows, "table_name string, load_no int, rows_before bigint, rows_added bigint, first_id bigint, last_id bigint")


def extend_segment_dimension(spark: SparkSession, tables_dir: str, later_category: str = "Age") -> DataFrame:
    """Load all segments but those of one category, then these, and give the dimension with its fact rows."""
    store = Store(spark, table_path(spark, f"segments/{uuid.uuid4().hex}"))
    segments = clean.cleaned_segments(spark, tables_dir)
    later = F.lower("category").eqNullSafe(later_category.lower())
    append_load(store, "first", {"demographics": segments.where(~later)})
    first = store.read("dim_demographic").select("segment_id", F.lit(1).alias("first_load"))
    append_load(store, "second", {"demographics": segments.where(later)})
    facts = store.read("fact_demographic_exclusion").groupBy("segment_id").agg(F.count("*").alias("fact_rows"))
    return store.read("dim_demographic").join(first, "segment_id", "left").join(facts, "segment_id", "left").select(
        "segment_id", "segment", "category", "primary_barrier", F.coalesce("first_load", F.lit(2)).alias("first_load"),
        F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"))


def _contents(store: Store, number: int) -> dict[str, tuple[int, object]]:
    """Rows of each table after a load, and a sum over their hashes that tells whether they are the same."""
    state = store.state(number)
    return {name: tuple(store.read(name, state).agg(F.count("*"), F.sum(F.xxhash64(*SPECS[name].schema.names).cast("decimal(38,0)"))).first())
            for name in LOAD_ORDER}


def undo_warehouse_load(spark: SparkSession, tables_dir: str, cutoff: datetime = APPEND_CUTOFF) -> DataFrame:
    """Load the warehouse with the returns up to a time, then with all, and take the second load back.

    The undo only says which stored files are in use again, so it needs no input.
    """
    store = Store(spark, table_path(spark, f"undo/{uuid.uuid4().hex}"))
    cleaned = clean.write_cleaned(spark, tables_dir)
    early = cleaned | {"monthly": cleaned["monthly"].where(F.col("submitted_at") < F.lit(cutoff))}
    _, first = load_into(store, star.build_all(spark, tables_dir, early), allow_missing=True, load="early returns")
    _, second = load_into(store, star.build_all(spark, tables_dir, cleaned), allow_missing=True, load="all returns")
    before, state = _contents(store, first), store.state(second)
    loaded = {name: store.read(name, state).count() for name in LOAD_ORDER}
    after = _contents(store, store.restore(first, "undo all returns"))
    rows = [(name, before[name][0], loaded[name], after[name][0], after[name] == before[name]) for name in LOAD_ORDER]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_loaded bigint, rows_restored bigint, restored boolean")
