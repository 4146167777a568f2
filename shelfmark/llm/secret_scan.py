"""Secrets in every historical version of every file, scanning each content once.

Histories repeat themselves: a file is unchanged in most versions and copied
between paths.  So contents are addressed by their SHA-256, and a ledger keeps
which rules, in which version, have seen which blob and what they found.  A
scan runs only the pairs of blob and rule version that the ledger lacks, adds
them to it, and joins the ledger's findings to every path and version.

Everything runs on Spark's own functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.session import run_folder
from shelfmark.sources.tables import table_path


class Rule(NamedTuple):
    """A kind of secret: leftmost matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = [
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=1,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", group=0, least=20),
    # Runs that are too short never count, so the pattern asks for the length at once.
    Rule("hex", r"[0-9a-f]{24,}", group=0, least=24),
]
#: Formats that are secrets wherever they stand.
MORE_RULES = [
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*", group=0, least=40),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", group=0, least=40),
]
RULES = BASE_RULES + MORE_RULES

LEDGER = "blob binary, rules array<string>, spans array<struct<rule:string,start:int,end:int>>"


def _spans(text: Column, matches: Column, rule: Rule) -> Column:
    """Where the matches lie, in code points with the end exclusive: the gaps between them tell."""
    long_enough = lambda found: F.char_length(
        F.regexp_extract(found, rule.pattern, rule.group) if rule.group else found
    ) >= rule.least
    parts = F.zip_with(
        F.slice(F.split(text, rule.pattern, -1), 1, F.size(matches)),
        matches,
        lambda gap, found: F.struct(
            F.char_length(gap).alias("gap"), F.char_length(found).alias("size"), long_enough(found).alias("ok")
        ),
    )
    none = F.array().cast("array<struct<rule:string,start:int,end:int>>")
    walked = F.aggregate(
        parts,
        F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda done, part: F.struct(
            (done["at"] + part["gap"] + part["size"]).alias("at"),
            F.when(
                part["ok"],
                F.array_append(
                    done["spans"],
                    F.struct(
                        F.lit(rule.name).alias("rule"),
                        (done["at"] + part["gap"]).alias("start"),
                        (done["at"] + part["gap"] + part["size"]).alias("end"),
                    ),
                ),
            )
            .otherwise(done["spans"])
            .alias("spans"),
        ),
    )
    return F.when(F.size(matches) > 0, walked["spans"]).otherwise(none)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame | None:
    """The ledger's rows, or None if there is none yet at this path."""
    try:
        return spark.read.schema(LEDGER).parquet(ledger)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def extend_ledger(versions: DataFrame, ledger: str, rules: list[Rule] = RULES) -> None:
    """Scan what the ledger has not seen yet, and append it.

    ``versions`` has ``text``; missing texts are empty.  A run that is stopped
    appends nothing and is simply repeated.
    """
    spark = versions.sparkSession
    text = F.coalesce("text", F.lit(""))
    blobs = versions.select(_address(text).alias("blob"), text.alias("text")).groupBy("blob").agg(F.first("text").alias("text"))
    names = F.array(*[F.lit(rule.name) for rule in rules])
    known = read_ledger(spark, ledger)
    if known is None:
        pending = blobs.withColumn("rules", names)
    else:
        done = known.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("done"))
        missing = F.array_except(names, F.coalesce("done", F.array().cast("array<string>")))
        pending = blobs.join(done, "blob", "left").select("blob", "text", missing.alias("rules"))
        pending = pending.filter(F.size("rules") > 0)
    matches = {
        rule.kind: F.when(
            F.array_contains("rules", rule.name), F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
        ).otherwise(F.array().cast("array<string>"))
        for rule in rules
    }
    spans = [_spans(F.col("text"), F.col(rule.kind), rule) for rule in rules]
    found = pending.withColumns(matches).select("blob", "rules", F.concat(*spans).alias("spans"))
    found.write.mode("append").parquet(ledger)


def _address(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def scan_history(versions: DataFrame, ledger: str, rules: list[Rule] = RULES) -> DataFrame:
    """Add ``spans`` to every version: what the current rules find in its text, by start and then by rule.

    A span is (start, kind, end): code points with the end exclusive, and
    ``kind`` the rule's place in ``rules``.  ``text`` goes, and so does an earlier
    column ``spans``; all other columns stay, whatever their names.
    """
    extend_ledger(versions, ledger, rules)
    current = F.create_map(*[x for i, rule in enumerate(rules) for x in (F.lit(rule.name), F.lit(i))])
    by_blob = (
        read_ledger(versions.sparkSession, ledger)
        .groupBy("blob")
        .agg(F.flatten(F.collect_list("spans")).alias("found"))
        .select(
            F.col("blob").alias("_blob"),
            F.array_sort(
                F.transform(
                    F.filter("found", lambda s: F.map_contains_key(current, s["rule"])),
                    lambda s: F.struct(s["start"].alias("start"), current[s["rule"]].alias("kind"), s["end"].alias("end")),
                )
            ).alias("_spans"),
        )
    )
    kept = F.struct(*[versions[c] for c in versions.columns if c not in ("text", "spans")])
    addressed = versions.select(kept.alias("version"), _address(F.coalesce("text", F.lit(""))).alias("_blob"))
    return addressed.join(by_blob, "_blob").select("version.*", F.col("_spans").alias("spans"))


def written(spans: Column, rules: list[Rule] = RULES) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ","
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and a hash of the base rules' spans, and all spans."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = scan_history(docs, f"{run_folder(spark, 'secrets')}/ledger")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < len(BASE_RULES))
    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{rule.kind}") for i, rule in enumerate(BASE_RULES)],
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
