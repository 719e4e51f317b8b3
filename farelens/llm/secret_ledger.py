"""Find secrets in documents, scanning each content and rule version once.

Contents are addressed by their SHA-256 digest.  A ledger keeps the findings of
every digest under every version of the rules; a scan looks only at pairs of
digest and version that the ledger lacks, appends what it finds, and joins the
ledger back to all paths that hold or held the content.  Everything is
built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.session import work_dir
from farelens.sources.tables import read_or_empty, read_table

RULE_VERSION = "2"

# kind: pattern, the group whose length counts, and its least length
RULES: dict[str, tuple[str, int, int]] = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    "forge": (r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 40),
    "signed": (r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", 0, 36),
}
BASE_KINDS = ("assign", "access", "hex")
SPAN = "struct<start:int,rank:int,end:int>"
LEDGER = "digest string, rule_version string, spans array<struct<start:int,rank:int,end:int>>"


def spans_of(text: Column, kind: str) -> Column:
    """Where a rule matches, leftmost first and without overlap, in code points.

    A text is its matches and the gaps between them in turn; their lengths add
    up to the positions.  Matches that are too short are dropped afterwards.
    """
    pattern, group, least = RULES[kind]
    rank = list(RULES).index(kind)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sized = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"), sized.alias("sized"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(done: Column, piece: Column) -> Column:
        begin = done["at"] + F.length(piece["gap"])
        end = begin + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        found = F.when(F.length(piece["sized"]) >= least, F.array(span)).otherwise(F.array().cast(f"array<{SPAN}>"))
        return F.struct(end.alias("at"), F.concat(done["spans"], found).alias("spans"))

    folded = F.aggregate(pieces, start, step, lambda x: x["spans"])
    return F.when(text.rlike(pattern), folded).otherwise(F.array().cast(f"array<{SPAN}>"))


def suspicious(text: Column) -> Column:
    """Whether any rule matches at all, whatever the length."""
    found = F.lit(False)
    for pattern, _, _ in RULES.values():
        found |= text.rlike(pattern)
    return found


def scan_unseen(contents: DataFrame, ledger: DataFrame, rule_version: str = RULE_VERSION) -> DataFrame:
    """Ledger rows for the digests that the ledger lacks under this rule version.

    ``contents`` has ``digest`` and ``text``, with repeats.  Only contents that
    some rule matches travel to be reduced to one of each; the others, nearly
    all, are told apart where they are read.
    """
    known = ledger.where(F.col("rule_version") == rule_version).select("digest")
    unseen = contents.join(known, "digest", "left_anti")
    text = F.when(suspicious(F.col("text")), F.col("text"))
    distinct = unseen.select("digest", text.alias("text")).distinct()
    spans = F.concat(*(spans_of(F.col("text"), kind) for kind in RULES))
    return distinct.select("digest", F.lit(rule_version).alias("rule_version"),
                           F.when(F.col("text").isNull(), F.array().cast(f"array<{SPAN}>")).otherwise(F.array_sort(spans)).alias("spans"))


def digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def update_ledger(versions: DataFrame, ledger_path: str, rule_version: str = RULE_VERSION) -> DataFrame:
    """Scan the contents of ``versions`` (``text``) that the ledger at ``ledger_path`` lacks.

    The ledger is created if missing.  Returns ``digest`` and ``spans`` of all contents that have findings.
    """
    spark = versions.sparkSession
    schema = spark.createDataFrame([], LEDGER).schema
    contents = versions.select(digest(F.col("text")).alias("digest"), F.coalesce("text", F.lit("")).alias("text"))
    scan_unseen(contents, read_or_empty(spark, ledger_path, schema), rule_version).write.mode("append").parquet(ledger_path)
    return (read_or_empty(spark, ledger_path, schema)
            .where((F.col("rule_version") == rule_version) & (F.size("spans") > 0)).select("digest", "spans"))


def scan_versions(versions: DataFrame, ledger_path: str, rule_version: str = RULE_VERSION) -> DataFrame:
    """Findings for every row of ``versions`` (``doc_id``, ``text``; other columns are ignored).

    Several versions of a document are several rows.  Returns ``doc_id``, ``digest`` and
    ``spans`` (start, rule number, end), an empty array where nothing was found; a null
    text counts as empty.
    """
    findings = update_ledger(versions, ledger_path, rule_version)
    return versions.select("doc_id", digest(F.col("text")).alias("digest")).join(findings, "digest", "left").select(
        "doc_id", "digest", F.coalesce("spans", F.array().cast(f"array<{SPAN}>")).alias("spans"))


def redact_secrets(documents: DataFrame, ledger_path: str, mask: str = "[secret]") -> DataFrame:
    """The documents, all columns, with ``mask`` in place of every secret.

    Only texts that some rule matches are joined to the ledger.
    """
    findings = update_ledger(documents, ledger_path).select(F.col("digest").alias("__digest"), F.col("spans").alias("__spans"))
    text = F.coalesce("text", F.lit(""))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        inside = span["start"] < done["at"]  # of the secret before
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["text"], gap, F.when(inside, "").otherwise(mask)).alias("text"))

    masked = F.aggregate("__spans", start, step, lambda x: F.concat(x["text"], F.substring(text, x["at"] + 1, F.length(text))))
    looks = suspicious(text)
    flagged = documents.where(looks).join(findings, digest(F.col("text")) == F.col("__digest"), "left")
    flagged = flagged.withColumn("text", F.when(F.col("__spans").isNull(), F.col("text")).otherwise(masked)).select(*documents.columns)
    return documents.where(~looks).union(flagged)


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, RULES))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of the whole ``documents`` table, from a ledger that starts empty."""
    found = scan_versions(read_table(spark, tables, "documents"), work_dir(spark, "secret-ledger"))
    count = lambda rank: F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_KINDS))
    return found.select("doc_id", *(count(i).alias(f"n_{kind}") for i, kind in enumerate(BASE_KINDS)),
                        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
