"""Secret scans with a ledger of texts that were scanned before.

Every text is addressed by its content. The ledger holds one row per distinct
text and version of the rules, with the findings; a run scans only pairs that
the ledger lacks, appends them, and joins the findings back to every document
that holds the text. Copies, moved files and old versions cost one scan.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.deploy import ship_package
from crashlens.llm.tables import rows_with_keys
from crashlens.llm.words import small_batches
from crashlens.sources.storage import path_exists, run_dir
from crashlens.sources.tables import read_table

#: kind, pattern, group that must be long enough, its least length. ASCII letters only, so that
#: no other script's letters count as equal.
RULES = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+", re.A), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}", re.A), 0, 24),
    ("private_key", re.compile(
        r"-----BEGIN (?:[A-Z]+ ){0,3}PRIVATE KEY-----\s+(?:[A-Za-z-]+: [^\n]*\n)*[A-Za-z0-9+/=\s]+-----END (?:[A-Z]+ ){0,3}PRIVATE KEY-----", re.A
    ), 0, 60),
    # Published forms of code hosting, chat, payment and map service tokens.
    ("service", re.compile(
        r"(?<![A-Za-z0-9_-])(?:gh[oprsu]_[A-Za-z0-9]{36}|glpat-[A-Za-z0-9_-]{20}|xox[abprs]-[0-9]+-[A-Za-z0-9-]{10,}"
        r"|[rs]k_live_[A-Za-z0-9]{24}|AIza[A-Za-z0-9_-]{35})[A-Za-z0-9_-]*", re.A
    ), 0, 20),
    ("web_token", re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", re.A), 0, 40),
)
#: The general kinds; the others name particular secrets.
BASE_KINDS = ("assign", "access", "hex")

#: Changes whenever a rule does; findings of other versions are not reused.
RULES_VERSION = hashlib.sha256(repr([(k, p.pattern, p.flags, g, n) for k, p, g, n in RULES]).encode()).hexdigest()[:16]

LEDGER_SCHEMA = "blob binary, rules string, spans array<struct<kind:string,start:int,end:int>>"


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start and then by the rules' order."""
    found = [
        (m.start(), order, kind, m.end())
        for order, (kind, pattern, group, least) in enumerate(RULES)
        for m in pattern.finditer(text)
        if m.end(group) - m.start(group) >= least
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    for batch in small_batches(batches):
        spans = [
            [dict(zip(("kind", "start", "end"), x, strict=True)) for x in find_secrets(text.as_py() or "")]
            for text in batch["text"]
        ]
        yield pa.RecordBatch.from_arrays(
            [batch["blob"], pa.array([RULES_VERSION] * len(spans), pa.string()), pa.array(spans, pa.list_(span))],
            ["blob", "rules", "spans"],
        )


def blob_id(text: Column) -> Column:
    """Content address of a text; null is the empty text."""
    return F.unhex(F.sha2(F.coalesce(text.cast("string"), F.lit("")).cast("binary"), 256))


def scan_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ledger: str | None = None
) -> DataFrame:
    """(``id_col``, blob, spans) for every row: the secrets of its whole text.

    ``ledger`` is the folder that keeps findings between runs, each run's in a
    folder of its own, so that runs may go on side by side; without
    it the run starts with an empty one in the shared folder. Null counts as the
    empty text, which has no findings. Repeated rows, and rows that share an id,
    each get the findings of their own text. Other columns are ignored. A run
    that fails leaves the ledger as it was."""
    spark = docs.sparkSession
    ship_package(spark)
    ledger = ledger or run_dir(spark, "secret-ledger")
    rows = docs.select(
        F.col(id_col).alias("id"), blob_id(F.col(text_col)).alias("blob"), F.col(text_col).cast("string").alias("text")
    )
    # One document stands for each text, so that texts need not be gathered.
    blobs = rows.groupBy("blob").agg(F.min("id").alias("id"))
    if path_exists(spark, ledger):
        seen = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.col("rules") == RULES_VERSION)
        blobs = blobs.join(seen, "blob", "left_anti")
    # One number per document and text keeps the list short; rows that share it by chance are scanned too.
    pick = F.xxhash64("id", "blob").alias("pick")
    unseen = rows_with_keys(rows.withColumn("pick", pick), blobs.select(pick))
    unseen.select("blob", "text").mapInArrow(_scan, LEDGER_SCHEMA).write.parquet(f"{ledger}/run={uuid.uuid4().hex}")
    known = (
        spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where((F.col("rules") == RULES_VERSION) & (F.size("spans") > 0))
        .groupBy("blob").agg(F.first("spans").alias("spans"))
    )
    return rows.select("id", "blob").join(known, "blob", "left").select(
        F.col("id").alias(id_col), "blob", F.coalesce("spans", F.array().cast("array<struct<kind:string,start:int,end:int>>")).alias("spans")
    )


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def mask_secrets(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by ``[kind]``; a span that starts within
    an earlier one goes with it."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def put(acc: Column, s: Column) -> Column:
        before = F.substring(text, acc.at + 1, F.greatest(s.start - acc.at, F.lit(0)))
        mark = F.when(s.start >= acc.at, F.concat(before, F.lit("["), s.kind, F.lit("]"))).otherwise("")
        return F.struct(F.concat(acc.done, mark).alias("done"), F.greatest(acc.at, s.end).alias("at"))

    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(spans, start, put, lambda acc: F.concat(acc.done, F.substring(text, acc.at + 1, F.length(text))))
    )


def shared_ledger(spark: SparkSession) -> str | None:
    """The ledger below the folder named in ``spark.checkpoint.dir``, if that is set."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    return f"{folder.rstrip('/')}/secret-ledger" if folder else None


def document_secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: numbers and a digest of the general kinds, and
    all spans. Texts that an earlier run has scanned are not scanned again."""
    found = scan_documents(read_table(spark, data_dir, "documents"), ledger=shared_ledger(spark))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    base = spans_text(F.filter("spans", lambda s: s.kind.isin(*BASE_KINDS)))
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(base.cast("binary"), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"),
    )
