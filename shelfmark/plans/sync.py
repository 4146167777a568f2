"""One stored catalog kept up to date, run after run, from volume files and result pages.

``sync_catalog`` goes on from the catalog that the last run left in a folder
the caller names.  However the landed rows are spread over runs, the catalog is
the same as after one run over all of them.  Late pages make that hard: one can
fill a gap, so that later pages count, or fail its term, so that items already
applied must be taken back.  So the folder also keeps

* ``pages``: every result page seen, as it landed;
* ``arrivals``: for each book the first and last accepted row, one entry per
  (load, term) for items of pages and one entry per change for volume files;
* ``walked``: which run last applied the stop rules to a (load, term).  Entries
  that an older run made for it no longer count;
* ``refused``: rows and items that the catalog cannot store, with the reason;
* ``base``: the catalog that the first run started from.

A run applies the stop rules again only where pages are new, and folds again
only books with new or withdrawn entries; all others are copied.  Everything a
run writes lies in a folder of its own and counts once its commit marker is
written, last of all.  A stopped run therefore leaves nothing that is read, and
can be run again.  Each folder takes one run at a time.  Older snapshots stay
until the owner of the folder removes them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.normalize import flatten
from shelfmark.operators.upsert import fold_landed, merge_folded
from shelfmark.plans.ingest import split_landed, volumes_from_pages
from shelfmark.schema import ARRIVAL_KEYS, RESULT_PAGES_SCHEMA
from shelfmark.session import join_path, read_if_present, remove_folder
from shelfmark.sources.catalog import catalog_scan
from shelfmark.sources.pages import GROUP_KEYS, PAGE_KEYS

# The feeds in their order where both hold a row for the same place.
PAGES, VOLUMES = 0, 1
# After this many runs the next one writes the kept tables whole, so that none is spread over ever more folders.
MERGE_AFTER = 50

_COMMIT = "run int, since int, folder string, base string, catalog string"


def _match(rows: DataFrame, others: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Semi or anti join on ``keys``, where NULL equals NULL."""
    found = others.select(*[F.col(k).alias(f"_other_{k}") for k in keys])
    return rows.join(found, reduce(lambda a, b: a & b, [F.equal_null(k, f"_other_{k}") for k in keys]), how)


def _current(rows: DataFrame, walked: DataFrame) -> DataFrame:
    """Rows of volume files, and those of pages that the latest walk of their (load, term) made."""
    latest = walked.groupBy(*[F.col(k).alias(f"_{k}") for k in GROUP_KEYS]).agg(F.max("run").alias("_latest"))
    same_group = reduce(lambda a, b: a & b, [F.equal_null(k, f"_{k}") for k in GROUP_KEYS])
    joined = rows.join(latest, same_group & (F.col("feed") == PAGES), "left")
    return joined.filter((F.col("feed") == VOLUMES) | (F.col("run") == F.col("_latest"))).select(*rows.columns)


def _entries(folded: DataFrame, feed: int, run: int) -> DataFrame:
    """Folded rows as ``arrivals``: their places in the order of arrival also name the feed."""
    group = [F.col(k) if k in folded.columns else F.lit(None).cast(t).alias(k)
             for k, t in zip(GROUP_KEYS, ("bigint", "string"))]
    seqs = [F.struct(*[F.col(s)[k].alias(k) for k in ARRIVAL_KEYS], F.lit(feed).alias("feed")).alias(s)
            for s in ("_first_seq", "_last_seq")]
    return folded.select(F.lit(run).alias("run"), F.lit(feed).alias("feed"), *group, "_vid", "_first", "_last", *seqs)


def _news(entries: DataFrame, stored: DataFrame) -> DataFrame:
    """Entries of volume files with an earlier first or a later last row than any stored for the book."""
    known = (
        _match(stored.filter(F.col("feed") == VOLUMES), entries, ["_vid"], "left_semi")
        .groupBy(F.col("_vid").alias("_known"))
        .agg(F.min("_first_seq").alias("_from"), F.max("_last_seq").alias("_to"))
    )
    news = F.col("_known").isNull() | (F.col("_first_seq") < F.col("_from")) | (F.col("_last_seq") > F.col("_to"))
    return entries.join(known, F.col("_vid") == F.col("_known"), "left").filter(news).select(*entries.columns)


def _fold(arrivals: DataFrame) -> DataFrame:
    """Per book the first and the last of its entries."""
    return arrivals.groupBy("_vid").agg(
        F.min_by("_first", "_first_seq").alias("_first"), F.max_by("_last", "_last_seq").alias("_last")
    )


def _commits(spark: SparkSession, place: str) -> list:
    """Committed runs in order."""
    marks = read_if_present(spark, join_path(place, "commits", "*"), _COMMIT)
    return sorted(marks.collect(), key=lambda r: r["run"]) if marks else []


def _commit(spark: SparkSession, place: str, run: int, since: int, folder: str, base: str, catalog: str) -> None:
    mark = spark.createDataFrame([(run, since, folder, base, catalog)], _COMMIT).coalesce(1)
    mark.write.mode("errorifexists").parquet(join_path(place, "commits", f"{run:08d}-{uuid.uuid4().hex}"))


def _stored(spark: SparkSession, commits: list, name: str, like: DataFrame) -> DataFrame:
    """The kept table ``name`` over all committed runs; empty, with the columns of ``like``, before the first."""
    if not commits:
        return like.filter(F.lit(False))
    folders = [join_path(c["folder"], name) for c in commits if c["run"] >= commits[-1]["since"]]
    return spark.read.schema(like.schema).parquet(*folders)


def sync_catalog(
    spark: SparkSession,
    place: str,
    books: DataFrame,
    volumes: DataFrame,
    result_pages: DataFrame,
    merge_after: int = MERGE_AFTER,
) -> DataFrame:
    """Bring the catalog kept in the folder ``place`` up to date and return it.

    ``volumes`` and ``result_pages`` may hold only what landed since the last
    run or everything so far; rows seen before change nothing.  ``books`` is
    the catalog to start from and serves only the first run.
    """
    commits = _commits(spark, place)
    run = commits[-1]["run"] + 1 if commits else 0
    folder = join_path(place, "runs", f"{run:08d}-{uuid.uuid4().hex}")

    def save(name: str, rows: DataFrame) -> DataFrame:
        path = join_path(folder, name)
        rows.write.mode("errorifexists").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    landed = result_pages.select(*RESULT_PAGES_SCHEMA.names).dropDuplicates(PAGE_KEYS)
    old_pages = _stored(spark, commits, "pages", landed)
    pages = save("pages", _match(landed, old_pages, PAGE_KEYS, "left_anti"))
    walked = save("walked", pages.select(*GROUP_KEYS).distinct().withColumn("run", F.lit(run)))

    touched_pages = _match(old_pages, walked, GROUP_KEYS, "left_semi").unionByName(pages)
    items = volumes_from_pages(touched_pages).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        items_ok, items_refused = split_landed(flatten(items, keep=("malformed",)), extra_reason=F.col("malformed"))
        rows_ok, rows_refused = split_landed(flatten(volumes))
        # written before they are compared with stored rows: the planner would carry every rule through those joins
        from_volumes = save("seen", _entries(fold_landed(rows_ok), VOLUMES, run))
        old_arrivals = _stored(spark, commits, "arrivals", from_volumes)
        from_pages = _entries(fold_landed(items_ok, by=tuple(GROUP_KEYS)), PAGES, run)
        arrivals = save("arrivals", from_pages.unionByName(_news(from_volumes, old_arrivals)))
        rows_refused = save("seen_refused", rows_refused.select(F.lit(run).alias("run"), F.lit(VOLUMES).alias("feed"), "*"))
        old_refused = _stored(spark, commits, "refused", rows_refused)
        new_refused = _match(rows_refused, old_refused.filter(F.col("feed") == VOLUMES), ARRIVAL_KEYS, "left_anti")
        items_refused = items_refused.select(F.lit(run).alias("run"), F.lit(PAGES).alias("feed"), "*")
        refused = save("refused", items_refused.unionByName(new_refused))
    finally:
        items.unpersist()

    if commits and pages.isEmpty() and arrivals.isEmpty() and refused.isEmpty():
        remove_folder(spark, folder)
        return catalog_scan(spark, commits[-1]["catalog"])

    if commits:
        base_path, catalog_path = commits[-1]["base"], commits[-1]["catalog"]
    else:
        base_path = catalog_path = join_path(folder, "base")
        save("base", books)
    old_walked = _stored(spark, commits, "walked", walked)
    all_arrivals, all_walked = old_arrivals.unionByName(arrivals), old_walked.unionByName(walked)
    withdrawn = _match(old_arrivals.filter(F.col("feed") == PAGES), walked, GROUP_KEYS, "left_semi")
    touched = save("touched", arrivals.select("_vid").union(withdrawn.select("_vid")).distinct())
    if not touched.isEmpty():
        ids = touched.withColumnRenamed("_vid", "book_id")
        folded = _fold(_current(_match(all_arrivals, touched, ["_vid"], "left_semi"), all_walked))
        changed = merge_folded(catalog_scan(spark, base_path).join(ids, "book_id", "left_semi"), folded)
        unchanged = catalog_scan(spark, catalog_path).join(ids, "book_id", "left_anti")
        save("catalog", unchanged.unionByName(changed))
        catalog_path = join_path(folder, "catalog")

    since = commits[-1]["since"] if commits else run
    if run - since >= merge_after:
        since, folder = run, join_path(folder, "merged")
        save("pages", old_pages.unionByName(pages))
        save("walked", all_walked.groupBy(*GROUP_KEYS).agg(F.max("run").alias("run")))
        save("arrivals", _current(all_arrivals, all_walked))
        save("refused", _current(old_refused.unionByName(refused), all_walked))
    _commit(spark, place, run, since, folder, base_path, catalog_path)
    return catalog_scan(spark, catalog_path)


def refused_so_far(spark: SparkSession, place: str) -> DataFrame | None:
    """Rows and items that the catalog kept in ``place`` refuses, with the reason; None before the first run."""
    commits = _commits(spark, place)
    if not commits:
        return None
    folders = [c["folder"] for c in commits if c["run"] >= commits[-1]["since"]]
    refused, walked = (spark.read.parquet(*[join_path(f, name) for f in folders]) for name in ("refused", "walked"))
    return _current(refused, walked).drop("run")
