"""Secret scanning with a ledger of what has been scanned.

Texts are addressed by their content. A text is scanned once per rule version,
however many documents or historical versions hold it; later runs scan only
pairs of content and rule version that the ledger lacks. Findings are then
joined back to every document that holds the content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.utils import AnalysisException

from ampline.session import fresh_folder


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose measured group is shorter than `least` are dropped.

    `hint` is a cheaper pattern that every text with a finding matches.
    """

    kind: str
    version: int
    pattern: str
    least: int
    group: int = 0
    hint: str = ""


#: In the order in which findings that start together are listed.
RULES = [
    Rule(
        "assign", 1,
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6, 2, r"(?i)(?:word|passwd|secret|token|key)[\"']?\x20*[:=]",
    ),
    Rule("access", 1, "AKIA[A-Z0-9]+", 20, 0, "AKIA[A-Z0-9]{16}"),
    Rule("hex", 1, "[0-9a-f]{24,}", 24, 0, "[0-9a-f]{24}"),
    Rule("pem", 1, "-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", 1, 0, "PRIVATE KEY-----"),
]
BASE = ("assign", "access", "hex")


def _pieces(text: Column, rule: Rule) -> Column:
    """Per match: length of the text before it since the last match, its own length, its measured length."""
    lengths = lambda parts: F.transform(parts, lambda part: F.char_length(part))
    gaps = F.split(text, rule.pattern, -1)
    found = [F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group)) for group in (0, rule.group)]
    pieces = F.arrays_zip(lengths(gaps).alias("gap"), lengths(found[0]).alias("length"), lengths(found[1]).alias("measured"))
    return F.when(text.rlike(rule.hint), pieces)


def scan_texts(texts: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Scan (`blob`, `text`, `done`) rows with the rules that `done` does not name.

    Returns `blob`, `rule` (kind@version), `kind` and `spans`, an array of start
    and end in code points, for every pair that was scanned; clean pairs have no
    spans. Positions are running sums over a text's matches, so the work is in
    proportion to the matches.
    """
    per_rule = F.array(
        *(
            F.struct(
                F.lit(f"{r.kind}@{r.version}").alias("rule"), F.lit(r.kind).alias("kind"),
                F.lit(r.least).alias("least"), _pieces(F.col("text"), r).alias("pieces"),
            )
            for r in rules
        )
    )
    scanned = texts.select("blob", "done", F.explode(per_rule).alias("r")).where("not array_contains(done, r.rule)")
    matches = scanned.select("blob", "r.*", F.posexplode_outer("r.pieces").alias("at", "piece"))
    before = Window.partitionBy("blob", "rule").orderBy("at")
    end = F.sum(F.col("piece.gap") + F.coalesce("piece.length", F.lit(0))).over(before)
    spans = matches.withColumn("end", end).withColumn("start", F.col("end") - F.col("piece.length"))
    good = F.col("piece.measured") >= F.col("least")
    return spans.groupBy("blob", "rule", "kind").agg(
        F.sort_array(F.collect_list(F.when(good, F.struct("start", "end")))).alias("spans")
    )


def read_ledger(spark: SparkSession, path: str) -> DataFrame | None:
    """The findings so far, or None before the first scan."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def scan(docs: DataFrame, ledger: str, *, key: str = "doc_id", text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """Scan what the ledger folder lacks, append it there, and return findings per document.

    One row per document row: the key, `blob` (SHA-256 of the text) and
    `findings`, an array of start, rank of the kind, end and kind in that order.
    A null text is an empty text. An empty table adds nothing to the ledger.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    held = docs.select(F.col(key).alias("id"), body.alias("text"), F.sha2(body, 256).alias("blob"))
    names = [f"{r.kind}@{r.version}" for r in rules]
    known = read_ledger(spark, ledger)
    texts = held
    if known is not None:
        done = known.where(F.col("rule").isin(names)).groupBy("blob").agg(F.collect_set("rule").alias("done"))
        texts = held.join(done, "blob", "left").where(f"done is null or size(done) < {len(names)}")
    else:
        texts = held.withColumn("done", F.lit(None).cast("array<string>"))
    empty = F.array().cast("array<string>")
    texts = texts.groupBy("blob").agg(F.first("text").alias("text"), F.coalesce(F.first("done"), empty).alias("done"))
    scan_texts(texts, rules).write.mode("append").parquet(ledger)
    ranks = F.create_map(*(F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)))
    found = (
        spark.read.parquet(ledger)
        .where(F.col("rule").isin(names) & (F.size("spans") > 0))
        .select("blob", "kind", "rule", F.explode("spans").alias("span"))
        .distinct()
        .groupBy("blob")
        .agg(F.sort_array(F.collect_list(F.struct("span.start", ranks["kind"].alias("rank"), "span.end", "kind"))).alias("findings"))
    )
    return held.select("id", "blob").join(found, "blob", "left").select(
        F.col("id").alias(key),
        "blob",
        F.coalesce("findings", F.array().cast(found.schema["findings"].dataType)).alias("findings"),
    )


def secret_report(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """Per document, its findings by kind and as text spans; a new ledger is begun where none is given."""
    found = scan(docs, ledger or fresh_folder(docs.sparkSession, "secret-ledger"))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("bigint")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ","
    )
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in BASE),
        F.sha2(listed(F.filter("findings", lambda f: f["kind"].isin(*BASE))), 256).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"),
        "blob",
    )
