"""Regional statistics: entry report, required-field check and the flattened series.

Only entries with a population of at most 25,000,000 are regions; larger ones are the country
and macro-regions. Values pass unchanged: no differencing, summing or filling beyond the
zero-filled empty deaths series.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.operators.dedup import keep_first, keep_last
from feedmart.schemas import MAX_REGION_POPULATION, SERIES_COLUMNS
from feedmart.sources.documents import invalid_documents
from feedmart.sources.statistics import parse_downloads, region_entries

VALUES = ("infected", "recovered", "dead")


@dataclass
class ParsedDownloads:
    """Valid downloads (doc_id, fetched_at, dates, data_text), their region entries, and the
    doc_id of each download that is not valid JSON."""
    downloads: DataFrame
    entries: DataFrame
    invalid: DataFrame


def split_by_validity(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid downloads, and the doc_id of the others."""
    return parsed.where("valid").drop("valid"), parsed.where("not valid").select("doc_id")


def parse_statistics(stat_docs: DataFrame) -> ParsedDownloads:
    """Lazy parse of the downloads; each use re-reads and re-parses the documents."""
    downloads, invalid = split_by_validity(parse_downloads(stat_docs))
    return ParsedDownloads(downloads, region_entries(downloads), invalid)


def stage_statistics(spark: SparkSession, stat_docs: DataFrame, root: str) -> ParsedDownloads:
    """Parse the downloads once and stage both levels as Parquet under ``root``.

    Every statistics report then reads the staged tables: the documents are scanned, checked
    and parsed once per run instead of once per branch of each query.
    """
    parse_downloads(stat_docs).write.mode("overwrite").parquet(f"{root}/downloads")
    downloads, invalid = split_by_validity(spark.read.parquet(f"{root}/downloads"))
    region_entries(downloads).write.mode("overwrite").parquet(f"{root}/entries")
    return ParsedDownloads(downloads, spark.read.parquet(f"{root}/entries"), invalid)


def _parsed(source) -> ParsedDownloads:
    return source if isinstance(source, ParsedDownloads) else parse_statistics(source)


def region_report(source) -> DataFrame:
    """Per download and region entry: header fields and series lengths."""
    p = _parsed(source)
    entries = p.entries
    sizes = p.downloads.select("doc_id", _size("dates").alias("n_dates"))
    joined = entries.join(sizes, "doc_id")
    return joined.select(
        "doc_id", "region_id", "name", "population", F.col("n_dates").cast("int").alias("n_dates"),
        *[_size(n).cast("int").alias(f"n_{n}") for n in ("cases", "cured", "deaths")], "kept")


def _size(name: str):
    """Array length, null for a null array whatever the session's sizeOfNull setting."""
    return F.when(F.col(name).isNotNull(), F.size(name))


def _entry_problems(entries: DataFrame) -> DataFrame:
    """Missing or empty required fields of the entries that are regions (doc_id, region_id, field)."""
    checked = entries.where(~F.coalesce(F.col("population") > F.lit(MAX_REGION_POPULATION), F.lit(False)))

    def empty_or_missing(name: str):
        return ~F.col(f"{name}_given") | (F.size(name) == 0)

    problems = F.array(
        F.when(F.col("name").isNull(), F.lit("info.name")),
        F.when(~F.col("population_given"), F.lit("info.population")),
        F.when(empty_or_missing("cases"), F.lit("cases")),
        F.when(empty_or_missing("cured"), F.lit("cured")),
        F.when(~F.col("has_deaths"), F.lit("deaths")))
    return checked.select("doc_id", "region_id", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("field"))


def required_fields(source) -> DataFrame:
    """Why a valid download is unusable: (doc_id, region_id, field).

    A missing or mistyped stat_struct.dates or stat_struct.data gives a row with a null
    region_id; otherwise each region entry gives one row per missing or empty field.
    """
    p = _parsed(source)
    return _problems(p.downloads, p.entries)


def rejected_downloads(problems: DataFrame, invalid: DataFrame) -> DataFrame:
    """Why downloads were set aside: their field problems, and field 'body' for invalid JSON."""
    return problems.unionByName(invalid.select("doc_id", F.lit(None).cast("string").alias("region_id"), F.lit("body").alias("field")))


def _problems(downloads: DataFrame, entries: DataFrame) -> DataFrame:
    doc_level = downloads.select("doc_id", F.explode(F.filter(F.array(
        F.when(F.col("dates").isNull(), F.lit("stat_struct.dates")),
        F.when(F.col("data_text").isNull(), F.lit("stat_struct.data"))), lambda p: p.isNotNull())).alias("field"))
    doc_level = doc_level.select("doc_id", F.lit(None).cast("string").alias("region_id"), "field")
    well_formed = downloads.where(F.col("dates").isNotNull() & F.col("data_text").isNotNull()).select("doc_id")
    entry_level = _entry_problems(entries.join(well_formed, "doc_id", "left_semi"))
    return doc_level.unionByName(entry_level)


def usable_downloads(source) -> tuple[DataFrame, DataFrame]:
    """(usable downloads, their region entries): valid JSON and no required-field problem."""
    p = _parsed(source)
    bad = _problems(p.downloads, p.entries).select("doc_id")
    usable = p.downloads.join(bad, "doc_id", "left_anti").select("doc_id", "fetched_at", "dates")
    return usable, p.entries


def series_rows(downloads: DataFrame, entries: DataFrame) -> DataFrame:
    """Flatten chosen downloads: one row per kept region and position of the date axis.

    ``downloads`` holds (doc_id, dates, ...) of the chosen downloads. A series shorter than the
    dates gives nulls, values beyond the dates are ignored; an empty or null deaths series
    reads as 0 as far as cases run and null beyond.
    """
    kept = entries.where(F.col("kept")).select("doc_id", "region_id", "name", "cases", "cured", "deaths")
    axis = downloads.select("doc_id", *[c for c in downloads.columns if c not in ("doc_id", "dates", "fetched_at")],
                            F.posexplode("dates").alias("i", "date"))
    rows = kept.join(axis, "doc_id")
    zero_filled = F.when(F.col("i") < F.size("cases"), F.lit(0).cast("long"))
    dead = F.when(F.coalesce(F.size("deaths"), F.lit(0)) > 0, F.get("deaths", F.col("i"))).otherwise(zero_filled)
    extra = [c for c in axis.columns if c not in ("doc_id", "i", "date")]
    return rows.select(
        "doc_id", *extra, "region_id", "i", "date",
        F.get("cases", F.col("i")).alias("infected"),
        F.get("cured", F.col("i")).alias("recovered"),
        dead.alias("dead"),
        F.col("name").alias("region"))


def newest_usable(usable: DataFrame) -> DataFrame:
    """The usable download with the latest fetched_at, then highest doc_id (zero or one row)."""
    latest = usable.agg(F.max(F.struct("fetched_at", "doc_id")).alias("_m")).select(F.col("_m.doc_id").alias("doc_id"))
    return usable.join(latest, "doc_id", "left_semi")


def regional_series(source) -> DataFrame:
    """The newest usable download flattened, ordered by date."""
    usable, entries = usable_downloads(source)
    chosen = newest_usable(usable)
    return series_rows(chosen, entries).select(*SERIES_COLUMNS).orderBy("date")


def series_all_fetches(source) -> DataFrame:
    """Every usable download flattened, each row with its doc_id."""
    usable, entries = usable_downloads(source)
    return series_rows(usable, entries).select("doc_id", *SERIES_COLUMNS)


def daily_last_downloads(usable: DataFrame) -> DataFrame:
    """Per calendar day of fetched_at, the usable download fetched last that day."""
    dated = usable.withColumn("snapshot_date", F.to_date("fetched_at"))
    last = keep_last(dated, ["snapshot_date"], ["fetched_at", "doc_id"], columns=["doc_id"])
    return dated.join(last.select("doc_id"), "doc_id", "left_semi")


def series_snapshots(source) -> DataFrame:
    """Per fetch day with a usable download, that day's last usable download flattened."""
    usable, entries = usable_downloads(source)
    days = daily_last_downloads(usable).select("doc_id", "dates", "snapshot_date")
    return series_rows(days, entries).select("snapshot_date", *SERIES_COLUMNS)


def _keyed_values(downloads: DataFrame, entries: DataFrame) -> DataFrame:
    """The values of chosen downloads per region key and date; a repeated date counts at its first position."""
    return keep_first(series_rows(downloads, entries), ["doc_id", "region_id", "date"], ["i"], columns=[*VALUES, "region"])


def regional_incidence(source) -> DataFrame:
    """New cases and deaths per day and the seven-day incidence per 100,000, from the newest usable download.

    Earlier values are looked up by calendar day, so a gap in the dates gives nulls. So does a date that is not
    written YYYY-MM-DD. Counts are revised, so results can be negative.
    """
    usable, entries = usable_downloads(source)
    rows = _keyed_values(newest_usable(usable), entries).join(entries.select("doc_id", "region_id", "population"), ["doc_id", "region_id"])
    day = F.when(F.col("date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.unix_date(F.col("date").try_cast("date")))
    rows = rows.withColumn("day", day)
    # A region has one row per date at most.
    by_day = Window.partitionBy("region_id").orderBy("day")
    since = lambda name, days: F.when(F.col("day").isNotNull(), F.col(name) - F.first(name).over(by_day.rangeBetween(-days, -days)))
    incidence = F.when(F.col("population") > 0, since("infected", 7) / F.col("population") * 100_000)
    return rows.select("region_id", "date", "region", since("infected", 1).alias("new_infected"), since("dead", 1).alias("new_dead"),
                       incidence.alias("incidence"))


def series_revisions(source) -> DataFrame:
    """Values that a usable download changed against the usable one before it, per region key and date."""
    usable, entries = usable_downloads(source)
    spark = usable.sparkSession
    # One row per download, so their order is worked out on the driver.
    order = [r["doc_id"] for r in usable.select("doc_id", "fetched_at").orderBy("fetched_at", "doc_id").collect()]
    places = spark.createDataFrame(list(zip(order, range(len(order)))), "doc_id long, place int")
    rows = _keyed_values(usable, entries).join(places, "doc_id")
    # A region and date has one row per download at most.
    earlier = Window.partitionBy("region_id", "date").orderBy("place")
    values = F.struct("place", *VALUES)
    both = rows.withColumn("before", F.lag(values).over(earlier)).where(F.col("before.place") == F.col("place") - 1)
    same = functools.reduce(lambda a, b: a & b, [F.col(v).eqNullSafe(F.col(f"before.{v}")) for v in VALUES])
    return both.where(~same).select("doc_id", "region_id", "date", *[
        c for v in VALUES for c in (F.col(f"before.{v}").alias(f"{v}_before"), F.col(v).alias(f"{v}_after"))])


def series_faults(source) -> DataFrame:
    """Cumulative values of usable downloads that cannot be right: doc_id, region_id, date, field, fault, value, bound.

    'fell': below the nearest earlier value (bound). 'gap': null between two values. 'excess': more recovered and dead
    (bound) than infected. Dates count in text order.
    """
    rows = _keyed_values(*usable_downloads(source))
    # A region has one row per date of its download.
    by_date = Window.partitionBy("doc_id", "region_id").orderBy("date")
    before, after = by_date.rowsBetween(Window.unboundedPreceding, -1), by_date.rowsBetween(1, Window.unboundedFollowing)
    fault = lambda name, kind, bound: F.struct(F.lit(name).alias("field"), F.lit(kind).alias("fault"),
                                               F.col(name).alias("value"), bound.cast("long").alias("bound"))
    closed = F.col("recovered") + F.col("dead")
    found = [F.when(closed > F.col("infected"), fault("infected", "excess", closed))]
    for name in VALUES:
        rows = rows.withColumn(f"{name}_before", F.last(name, ignorenulls=True).over(before)).withColumn(
            f"{name}_follows", F.count(name).over(after) > 0)
        earlier = F.col(f"{name}_before")
        found += [F.when(F.col(name) < earlier, fault(name, "fell", earlier)),
                  F.when(F.col(name).isNull() & earlier.isNotNull() & F.col(f"{name}_follows"), fault(name, "gap", F.lit(None)))]
    faults = rows.select("doc_id", "region_id", "date", F.explode(F.array(*found)).alias("found"))
    return faults.where(F.col("found").isNotNull()).select("doc_id", "region_id", "date", "found.*")


def malformed_documents(payment_docs: DataFrame, stat_docs: DataFrame) -> DataFrame:
    """Delivered documents, payment or statistics, whose body is not one valid JSON object."""
    return invalid_documents(payment_docs, "payment_docs", "delivered_at").unionByName(
        invalid_documents(stat_docs, "stat_docs", "fetched_at"))


def publish_regional_series(spark, source, root: str) -> DataFrame:
    """Write the newest usable download's series as the current CSV extract (replacing the
    previous one) and as the dated extract of its fetch day; return the series by date. Why
    downloads were unusable goes to ``root/rejected``.

    The series is materialised once as the current extract; the dated copy is read back from it
    and stamped with the chosen download's fetch day (one value, collected).
    """
    from feedmart.functions.scalar import as_of_literal
    from feedmart.schemas import SERIES_SCHEMA
    from feedmart.sinks.files import read_csv, write_csv_current, write_csv_snapshot
    p = _parsed(source)
    rejected_downloads(required_fields(p), p.invalid).write.mode("overwrite").parquet(f"{root}/rejected")
    usable, entries = usable_downloads(p)
    chosen = newest_usable(usable)
    current = f"{root}/current"
    write_csv_current(series_rows(chosen, entries).select(*SERIES_COLUMNS).orderBy("date"), current)
    published = read_csv(spark, current, SERIES_SCHEMA)
    fetched = chosen.select("fetched_at").collect()
    if fetched:
        day = as_of_literal(fetched[0]["fetched_at"]).cast("date")
        write_csv_snapshot(published.withColumn("snapshot_date", day), f"{root}/daily")
    return published.orderBy("date")


def publish_series_snapshots(spark, source, root: str) -> DataFrame:
    """Write one dated CSV extract per fetch day (replacing only the days present) and
    return the snapshot rows."""
    from feedmart.schemas import SNAPSHOT_SCHEMA
    from feedmart.sinks.files import read_csv, write_csv_snapshot
    daily = f"{root}/daily"
    write_csv_snapshot(series_snapshots(source), daily)
    return read_csv(spark, daily, SNAPSHOT_SCHEMA).select("snapshot_date", *SERIES_COLUMNS)
