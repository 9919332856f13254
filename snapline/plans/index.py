"""Index snapshots: flattening, the constituents warehouse table and analyses over it.

The warehouse table ``index_constituents`` holds one row per coin and snapshot instant. Landings
are resolved with "latest landing wins": the same instant may be landed several times, hours or
days apart, and the newest landing's row is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapline.functions.timestamps import date_after, floor_millis, parse_iso_instant, utc_date
from snapline.operators.dedup import first_per_key, landing_order, latest_landing_wins, null_safe_anti_join, top_n
from snapline.operators.reshape import index_history_rows, index_snapshot_rows
from snapline.operators.series import day_runs, neighbour_instants
from snapline.session import materialize
from snapline.sources.landed import read_landed

CONSTITUENT_COLUMNS = ["coin_id", "coin_name", "symbol", "weight", "url", "index_value", "last_update"]
KEY = ["last_update", "coin_id"]


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "index_docs")


def rejection_reason() -> F.Column:
    """Why an index document must not be loaded, or null."""
    return F.when(F.coalesce(F.col("status.error_code"), F.lit("")) != "0", F.lit("error_envelope")).when(
        F.col("data").isNull(), F.lit("missing_data")
    )


def accepted(docs: DataFrame) -> DataFrame:
    return docs.where(rejection_reason().isNull())


def rejected(docs: DataFrame) -> DataFrame:
    """Quarantine rows: documents that are not loaded, with one reason each."""
    return docs.select("doc_id", "path", "modified_at", rejection_reason().alias("reject_reason")).where(
        F.col("reject_reason").isNotNull()
    )


def flatten_index_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Lake rows: one per constituent of every snapshot with data, error status not checked."""
    rows = index_snapshot_rows(_docs(spark, root))
    return rows.select(
        "doc_id",
        F.col("ordinal").cast("int").alias("ordinal"),
        "id",
        "name",
        "symbol",
        "url",
        "weight",
        "index_value",
        "percent_change_24h",
        floor_millis("last_update").alias("last_update"),
    )


def constituent_rows(docs: DataFrame) -> DataFrame:
    """Flattened rows of accepted documents with lineage, before de-duplication."""
    stamped = accepted(docs).withColumn("snapshot_date", date_after("path", "index_daily_"))
    rows = index_snapshot_rows(stamped, extra=["snapshot_date"])
    return rows.select(
        "doc_id",
        "path",
        "modified_at",
        "ordinal",
        F.col("id").alias("coin_id"),
        F.col("name").alias("coin_name"),
        "symbol",
        "weight",
        "url",
        "index_value",
        "percent_change_24h",
        "last_update",
        "snapshot_date",
    )


def constituents_from_docs(docs: DataFrame, keep_lineage: bool = False) -> DataFrame:
    """The ``index_constituents`` rows of a set of landed documents."""
    best = latest_landing_wins(constituent_rows(docs), KEY)
    if keep_lineage:
        return best
    return best.select(*CONSTITUENT_COLUMNS)


def daily_index_load(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse rows of ``index_constituents``: one per coin and snapshot instant."""
    return constituents_from_docs(_docs(spark, root))


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return daily_index_load(spark, root).where(F.col("last_update").isNotNull())


def index_weight_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each coin's weight beside its weight at the immediately preceding snapshot instant.

    The de-duplicated snapshot rows feed three branches (rows, instants, previous rows), so they
    are materialised once instead of being unnested and de-duplicated three times.
    """
    rows = materialize(_snapshots(spark, root).select("coin_id", "last_update", "weight"))
    return weight_changes(rows)


def weight_changes(rows: DataFrame) -> DataFrame:
    """(coin_id, last_update, weight) rows to weight changes against the preceding instant.

    The preceding instant is looked up per instant, then the coin's row there is found with an
    equi-join on (coin_id, instant), which is unique, so no coin's history is sorted in one task.
    """
    nb = neighbour_instants(rows, "last_update")
    cur = rows.join(nb, "last_update")
    prev = rows.select(
        F.col("coin_id").alias("p_coin_id"),
        F.col("last_update").alias("p_last_update"),
        F.col("weight").alias("prev_weight"),
    )
    joined = cur.join(
        prev,
        cur["coin_id"].eqNullSafe(prev["p_coin_id"]) & (cur["prev_last_update"] == prev["p_last_update"]),
        "left",
    )
    return joined.select(
        "coin_id",
        "last_update",
        "weight",
        "prev_weight",
        (F.col("weight") - F.col("prev_weight")).alias("delta"),
    )


def index_membership_changes(spark: SparkSession, root: str) -> DataFrame:
    """Coins entering and leaving the index between consecutive snapshot instants."""
    rows = materialize(_snapshots(spark, root).select("coin_id", "last_update"))
    nb = neighbour_instants(rows, "last_update")
    cur = rows.join(nb, "last_update")
    members = rows.select(F.col("coin_id").alias("m_coin_id"), F.col("last_update").alias("m_last_update"))

    def absent_at(side: str) -> DataFrame:
        c = cur.where(F.col(side).isNotNull())
        return c.join(
            members,
            c["coin_id"].eqNullSafe(members["m_coin_id"]) & (c[side] == members["m_last_update"]),
            "left_anti",
        )

    enter = absent_at("prev_last_update").select("last_update", "coin_id", F.lit("enter").alias("change"))
    exit_ = absent_at("next_last_update").select(
        F.col("next_last_update").alias("last_update"), "coin_id", F.lit("exit").alias("change")
    )
    return enter.unionByName(exit_)


def index_weight_sum_check(spark: SparkSession, root: str) -> DataFrame:
    """Member count and weight total of each snapshot instant; ok when the total is 100 +/- 0.1."""
    agg = _snapshots(spark, root).groupBy("last_update").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("weight").alias("weight_sum"),
        F.count(F.when(F.col("weight").isNull(), 1)).alias("null_weights"),
    )
    ok = F.coalesce((F.abs(F.col("weight_sum") - 100) <= 0.1) & (F.col("null_weights") == 0), F.lit(False))
    return agg.withColumn("ok", ok)


def coin_daily_weight(spark: SparkSession, root: str) -> DataFrame:
    """Per coin and UTC day: snapshot count and average, least and greatest weight."""
    return (
        _snapshots(spark, root)
        .groupBy("coin_id", utc_date("last_update").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("snapshots"),
            F.avg("weight").alias("avg_weight"),
            F.min("weight").alias("min_weight"),
            F.max("weight").alias("max_weight"),
        )
    )


def coin_top_k_daily(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k heaviest coins of each day by average weight (ties to the smaller coin id)."""
    daily = coin_daily_weight(spark, root)
    order = [F.col("avg_weight").desc_nulls_last(), F.col("coin_id").asc()]
    return top_n(daily, ["event_date"], order, k).select("event_date", "rank", "coin_id", "avg_weight")


def _level_snapshots(docs: DataFrame) -> DataFrame:
    snaps = accepted(docs).select(
        "doc_id",
        "path",
        "modified_at",
        F.col("data.value").alias("value"),
        parse_iso_instant("data.last_update").alias("instant"),
    )
    snaps = snaps.where(F.col("value").isNotNull() & F.col("instant").isNotNull())
    return latest_landing_wins(snaps, ["instant"], ordinal=None)


def level_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The index level (``value``) at every snapshot ``instant``."""
    return _level_snapshots(_docs(spark, root))


def index_level_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily open, high, low and close of the index level."""
    snaps = _level_snapshots(_docs(spark, root))
    return snaps.groupBy(utc_date("instant").alias("event_date")).agg(
        F.min_by("value", "instant").alias("open"),
        F.max("value").alias("high"),
        F.min("value").alias("low"),
        F.max_by("value", "instant").alias("close"),
        F.count(F.lit(1)).alias("snapshots"),
    )


def coin_index_tenure(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of consecutive snapshot days on which a coin is an index member."""
    # (coin, day) pairs feed both the day numbering and the runs: compute them once.
    member_days = materialize(
        _snapshots(spark, root).select("coin_id", utc_date("last_update").alias("day")).distinct()
    )
    # Dense numbering of the days that have snapshots; bounded by the calendar span.
    days = member_days.select("day").distinct()
    days = days.withColumn("day_no", F.row_number().over(Window.orderBy("day")))
    numbered = member_days.join(days, "day")
    runs = day_runs(numbered, ["coin_id"], "day", "day_no")
    return runs.groupBy("coin_id", "run_id").agg(
        F.min("day").alias("run_start"), F.max("day").alias("run_end"), F.count(F.lit(1)).cast("int").alias("days")
    ).drop("run_id")


def index_latest_members(spark: SparkSession, root: str) -> DataFrame:
    """Members of the newest snapshot instant ranked by weight."""
    snaps = _snapshots(spark, root)
    newest = snaps.agg(F.max("last_update").alias("newest"))
    # A single-row side: broadcasting it is always safe.
    latest = snaps.join(F.broadcast(newest), snaps["last_update"] == newest["newest"]).drop("newest")
    w = Window.orderBy(F.col("weight").desc_nulls_last(), F.col("coin_id").asc_nulls_last())
    return latest.select(
        F.row_number().over(w).cast("int").alias("rank"), "coin_id", "coin_name", "symbol", "weight", "last_update"
    )


def index_duplicate_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Instants landed more than once, with landing count, first and last landing, same member set."""
    docs = _docs(spark, root).where(F.col("data").isNotNull())
    per_doc = docs.select(
        parse_iso_instant("data.last_update").alias("last_update"),
        "modified_at",
        F.array_sort(F.array_distinct(F.coalesce(F.col("data.constituents.id"), F.array().cast("array<bigint>")))).alias(
            "ids"
        ),
    ).where(F.col("last_update").isNotNull())
    agg = per_doc.groupBy("last_update").agg(
        F.count(F.lit(1)).alias("landings"),
        F.min("modified_at").alias("first_landed"),
        F.max("modified_at").alias("last_landed"),
        F.min("ids").alias("_lo"),
        F.max("ids").alias("_hi"),
    )
    return agg.where(F.col("landings") >= 2).select(
        "last_update", "landings", "first_landed", "last_landed", (F.col("_lo") == F.col("_hi")).alias("same_members")
    )


def late_landing_report(spark: SparkSession, root: str) -> DataFrame:
    """Index landings per snapshot day, how many landed over an hour late, and the worst delay."""
    docs = _docs(spark, root).select("modified_at", parse_iso_instant("data.last_update").alias("instant"))
    docs = docs.where(F.col("instant").isNotNull())
    delay = F.unix_micros("modified_at") - F.unix_micros("instant")
    return docs.groupBy(utc_date("instant").alias("event_date")).agg(
        F.count(F.lit(1)).alias("landings"),
        F.count(F.when(delay > 3600 * 1_000_000, 1)).alias("late"),
        (F.max(delay) / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
    )


def snapshot_date_stamp(spark: SparkSession, root: str) -> DataFrame:
    """Each landing's run date (from its file name) beside its event and landing dates."""
    docs = _docs(spark, root)
    event_date = utc_date(parse_iso_instant("data.last_update"))
    landing_date = utc_date("modified_at")
    return docs.select(
        "doc_id",
        date_after("path", "index_daily_").alias("snapshot_date"),
        event_date.alias("event_date"),
        landing_date.alias("landing_date"),
        F.datediff(landing_date, event_date).cast("int").alias("lag_days"),
    )


def index_history_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Daily snapshots bundled per ISO week into one JSON document shaped like a backfill run.

    A week's document holds at most one entry per snapshot instant of that week, so its size is
    bounded by the polling rate, not by the number of landings.
    """
    docs = accepted(_docs(spark, root)).select(
        "doc_id",
        "path",
        "modified_at",
        parse_iso_instant("data.last_update").alias("instant"),
        F.col("data.value").alias("value"),
        F.col("data.last_update").alias("update_time"),
        F.col("data.constituents").alias("constituents"),
    )
    snaps = latest_landing_wins(docs.where(F.col("instant").isNotNull()), ["instant"], ordinal=None)
    weekly = snaps.groupBy(F.to_date(F.date_trunc("week", "instant")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("snapshot_count"),
        F.array_sort(F.collect_list(F.struct("instant", "value", "update_time", "constituents"))).alias("entries"),
    )
    data = F.transform("entries", lambda e: F.struct(e["value"].alias("value"), e["update_time"].alias("update_time"), e["constituents"].alias("constituents")))
    return weekly.select(
        "week_start",
        "snapshot_count",
        F.to_json(F.struct(data.alias("data")), {"ignoreNullFields": "false"}).alias("doc"),
    )


# ---------------------------------------------------------------- backfill runs


def _history(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "index_history_docs")


def flatten_index_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per constituent of each daily snapshot of each backfill run; repeats stay."""
    rows = index_history_rows(_history(spark, root))
    return rows.select(
        "doc_id",
        F.col("entry").cast("int").alias("entry"),
        F.col("ordinal").cast("int").alias("ordinal"),
        "id",
        "name",
        "symbol",
        "url",
        "weight",
        "index_value",
        floor_millis("last_update").alias("last_update"),
    )


def backfill_constituent_rows(history: DataFrame) -> DataFrame:
    rows = index_history_rows(history)
    return rows.select(
        "doc_id",
        "path",
        "modified_at",
        "entry",
        "ordinal",
        F.col("id").alias("coin_id"),
        F.col("name").alias("coin_name"),
        "symbol",
        "weight",
        "url",
        "index_value",
        "last_update",
    )


def backfill_constituents(history: DataFrame, keep_lineage: bool = False) -> DataFrame:
    rows = backfill_constituent_rows(history)
    order = landing_order(ordinal=None) + [F.col("entry").asc(), F.col("ordinal").asc()]
    best = first_per_key(rows, KEY, order)
    return best if keep_lineage else best.select(*CONSTITUENT_COLUMNS)


def index_backfill_load(spark: SparkSession, root: str) -> DataFrame:
    """Backfill runs as ``index_constituents`` rows, shared days and overlapping runs collapsed."""
    return backfill_constituents(_history(spark, root))


def index_history_union_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily and backfill constituents in one series; a key present in both keeps the daily row."""
    daily = daily_index_load(spark, root).withColumn("origin", F.lit("daily"))
    backfill = index_backfill_load(spark, root).withColumn("origin", F.lit("backfill"))
    only_backfill = null_safe_anti_join(backfill, daily, KEY)
    return daily.unionByName(only_backfill)


def backfill_windows(spark: SparkSession, root: str, step_days: int = 9) -> DataFrame:
    """The 9-day request windows that cover each backfill run, sharing endpoints."""
    snaps = _history(spark, root).select("doc_id", F.explode("data.update_time").alias("t"))
    span = (
        snaps.select("doc_id", utc_date(parse_iso_instant("t")).alias("d"))
        .where(F.col("d").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("d").alias("start"), F.max("d").alias("end"))
        .where(F.col("start") < F.col("end"))
    )
    begins = span.select(
        "doc_id",
        "end",
        F.posexplode(F.sequence("start", F.date_sub("end", 1), F.expr(f"INTERVAL {step_days} DAYS"))).alias(
            "n", "window_start"
        ),
    )
    return begins.select(
        "doc_id",
        (F.col("n") + 1).cast("int").alias("window_no"),
        "window_start",
        F.least(F.date_add("window_start", step_days), F.col("end")).alias("window_end"),
    )


def flag_missing_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every backfill constituent with the list of its missing fields ('name', 'symbol')."""
    rows = index_history_rows(_history(spark, root))
    missing = F.array_compact(
        F.array(
            F.when(F.col("name").isNull(), F.lit("name")),
            F.when(F.col("symbol").isNull(), F.lit("symbol")),
        )
    )
    return rows.select(
        "doc_id",
        F.col("entry").cast("int").alias("entry"),
        F.col("ordinal").cast("int").alias("ordinal"),
        "id",
        missing.alias("missing"),
    )


def index_turnover_daily(spark: SparkSession, root: str) -> DataFrame:
    """Index churn per UTC day.

    The turnover of a snapshot is half the sum, over coins in it or in the preceding snapshot, of
    the absolute weight change (a coin absent on one side counts with weight 0, null weights count
    as 0). Per day: the snapshots that have a predecessor, and their mean and greatest turnover.
    """
    rows = materialize(
        _snapshots(spark, root).select("coin_id", "last_update", F.coalesce("weight", F.lit(0.0)).alias("w"))
    )
    nb = neighbour_instants(rows, "last_update")
    cur = rows.join(nb, "last_update")
    other = rows.select(F.col("coin_id").alias("o_coin"), F.col("last_update").alias("o_time"), F.col("w").alias("o_w"))

    def side(time_col: str) -> DataFrame:
        c = cur.where(F.col(time_col).isNotNull())
        return c.join(other, c["coin_id"].eqNullSafe(other["o_coin"]) & (c[time_col] == other["o_time"]), "left")

    # Coins present at an instant, against the preceding instant (0 when absent there).
    present = side("prev_last_update").select(
        "last_update", F.abs(F.col("w") - F.coalesce("o_w", F.lit(0.0))).alias("d")
    )
    # Coins that left: present at the preceding instant, absent at the next one.
    left = (
        side("next_last_update")
        .where(F.col("o_coin").isNull() & F.col("o_time").isNull())
        .select(F.col("next_last_update").alias("last_update"), F.abs("w").alias("d"))
    )
    per_instant = present.unionByName(left).groupBy("last_update").agg((F.sum("d") / 2).alias("turnover"))
    return per_instant.groupBy(utc_date("last_update").alias("event_date")).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.avg("turnover").alias("avg_turnover"),
        F.max("turnover").alias("max_turnover"),
    )
