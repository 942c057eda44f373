"""Scan texts for secrets once per distinct content, with a ledger of what was scanned.

Every text is addressed by its SHA-256. The ledger holds, for each content, the rules (with
their versions) it was scanned by and what they found. A scan reads only contents and rule
versions that the ledger lacks, appends them, and joins the findings back to every document
with that content. Everything is a DataFrame expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classlens.llm.inputs import materialize, read_table
from classlens.sources.sinks import append_rows, read_stored
from classlens.sources.storage import job_dir


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches whose ``group`` has fewer than ``least`` characters are
    dropped. Raise ``version`` when the pattern changes, and old contents are scanned anew."""

    kind: str
    pattern: str
    version: int = 1
    group: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
         r"([A-Za-z0-9+/_.=-]+)", group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
_KEY_EDGE = r"[A-Z0-9 ]{0,30}PRIVATE KEY(?: BLOCK)?-----"
#: What stands between the lines of a key: also quotes, comment marks and written-out breaks.
_BREAK = r"""(?:\\[nr]|[\s"'+,>#|*\\])"""
RULES = (
    *BASE_RULES,
    # A key runs to its END line. Where that is missing, it runs over header lines and long
    # base64 lines, and the shorter line that ends them.
    Rule("keyblock", "-----BEGIN " + _KEY_EDGE + "(?:"
         r"(?:[^-]++|-(?!----))*+-----END " + _KEY_EDGE + "|"
         rf"(?:(?:{_BREAK}*+[A-Za-z-]{{1,30}}:\x20[^\n\\]*+)*+"
         rf"(?:{_BREAK}*+[A-Za-z0-9+/]{{24,}}+={{0,2}})++"
         rf"(?:(?!\s*\n\s*\n){_BREAK}++[A-Za-z0-9+/]++"
         r"""(?:={1,2}|(?=[^\S\n]*(?:[\n\\"']|\z))))?)?)""",
         version=2),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)

#: Matches counted together.
TOGETHER = 256

_FINDINGS = "array<struct<start: int, end: int, rule: string>>"
LEDGER = T.StructType([
    T.StructField("blob", T.StringType()),
    T.StructField("rules", T.ArrayType(T.StringType())),
    T.StructField("findings", T.ArrayType(T.StructType([
        T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
        T.StructField("rule", T.StringType())]))),
])


def _find(text: Column, rule: Rule) -> Column:
    """Leftmost non-overlapping matches of a rule, as code point ranges.

    The text between matches gives their places: each starts where all earlier pieces and
    matches end.
    """
    pattern = F.lit(rule.pattern)
    matched = F.regexp_extract_all(text, pattern, F.lit(0))
    judged = matched if not rule.group else F.regexp_extract_all(
        text, pattern, F.lit(rule.group))
    steps = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(matched, F.length).alias("size"),
        F.transform(judged, F.length).alias("judged"),
    )
    none = F.expr(f"cast(array() as {_FINDINGS})")
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + piece["gap"]
        end = begin + F.coalesce(piece["size"], F.lit(0))
        hit = F.struct(begin.alias("start"), end.alias("end"), F.lit(rule.key).alias("rule"))
        found = F.when(piece["judged"] >= rule.least, F.concat(state["found"], F.array(hit)))
        return F.struct(end.alias("at"), F.coalesce(found, state["found"]).alias("found"))

    def place(state: Column, part: Column) -> Column:
        moved = F.concat(state["starts"], F.array(state["at"]))
        return F.struct((state["at"] + part["at"]).alias("at"), moved.alias("starts"))

    # Lists are copied as they grow, so places are first counted within groups of matches.
    groups = F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / TOGETHER).cast("int"))
    parts = F.transform(groups, lambda i: F.aggregate(
        F.slice(steps, i * TOGETHER + 1, F.lit(TOGETHER)), start, step))
    first = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<int>)").alias("starts"))
    starts = F.aggregate(parts, first, place, lambda state: state["starts"])
    spans = F.flatten(F.zip_with(parts, starts, lambda part, at: F.transform(
        part["found"], lambda f: F.struct((f["start"] + at).alias("start"), (f["end"] + at).alias("end"),
                                          f["rule"].alias("rule")))))
    return F.when(text.rlike(rule.pattern), spans).otherwise(
        F.expr(f"cast(array() as {_FINDINGS})"))


def content_address(text: Column) -> Column:
    """The address of a text: its SHA-256; null counts as empty."""
    return F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256)


def scan(documents: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets in each document, scanning only what the table at ``ledger`` lacks.

    Returns ``doc_id``, ``blob`` (the content's address) and ``findings`` (``start``,
    ``end`` as code points, end exclusive, and ``rule``, in the order of places and rules),
    one row per input row, repeated rows and null ids included.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = documents.select(F.col("doc_id").cast("long"), text.alias("text"))
    addressed = docs.withColumn("blob", content_address(F.col("text")))
    paths = materialize(addressed.select("doc_id", "blob"), "blob-paths")
    keys = F.array(*[F.lit(r.key) for r in rules])

    known = read_stored(spark, ledger, LEDGER).groupBy("blob").agg(
        F.array_distinct(F.flatten(F.collect_list("rules"))).alias("known"))
    none = F.expr("cast(array() as array<string>)")
    pending = (
        paths.groupBy("blob").agg(F.min("doc_id").alias("first_id"))
        .join(known, "blob", "left")
        .select("blob", "first_id",
                F.array_except(keys, F.coalesce("known", none)).alias("missing"))
        .filter(F.size("missing") > 0)
    )
    unseen = addressed.join(
        pending.withColumnRenamed("blob", "address"),
        (F.col("blob") == F.col("address")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
    findings = F.flatten(F.array(*[
        F.when(F.array_contains("missing", r.key), _find(F.col("text"), r)).otherwise(
            F.expr(f"cast(array() as {_FINDINGS})"))
        for r in rules
    ]))
    append_rows(unseen.select("blob", F.col("missing").alias("rules"),
                              findings.alias("findings")), ledger)

    order = {r.key: i for i, r in enumerate(rules)}
    rank = F.create_map(*[F.lit(x) for pair in order.items() for x in pair])
    by_blob = (
        read_stored(spark, ledger, LEDGER)
        .filter(F.size("findings") > 0)
        .groupBy("blob")
        .agg(F.flatten(F.collect_list("findings")).alias("findings"))
    )
    current = F.filter("findings", lambda f: F.array_contains(keys, f["rule"]))
    ranked = F.array_sort(F.transform(current, lambda f: F.struct(
        f["start"].alias("start"), rank[f["rule"]].alias("rank"), f["end"].alias("end"),
        f["rule"].alias("rule"))))
    sorted_ = paths.join(by_blob, "blob", "left").select("doc_id", "blob", ranked.alias("ranked"))
    # A content that was scanned twice at once has each finding twice, side by side.
    once = F.filter("ranked", lambda f, i: (i == 0) | (f != F.element_at("ranked", F.greatest(i, F.lit(1)))))
    listed = F.transform(once, lambda f: F.struct(
        f["start"].alias("start"), f["end"].alias("end"), f["rule"].alias("rule")))
    return sorted_.select(
        "doc_id", "blob",
        F.coalesce(listed, F.expr(f"cast(array() as {_FINDINGS})")).alias("findings"))


def redact(documents: DataFrame, ledger: str, mark: str = "[secret]") -> DataFrame:
    """The documents with every secret replaced by ``mark``; other columns stay, and
    ``n_chars``, where there is one, is counted anew for changed texts."""
    # Longer names than any column has clash with none.
    blob, findings = (name + max(documents.columns, key=len) for name in ("_blob_", "_findings_"))
    found = scan(documents, ledger).filter(F.size("findings") > 0).select(
        F.col("blob").alias(blob), F.col("findings").alias(findings))
    secrets = materialize(found.dropDuplicates([blob]), "secrets")
    joined = documents.join(secrets, content_address(documents["text"]) == F.col(blob), "left")
    clean = F.expr("""
        aggregate(:findings, named_struct('at', 0, 'out', ''), (s, f) -> if(f.end <= s.at, s,
            named_struct('at', f.end, 'out', concat(s.out,
                if(f.start >= s.at, concat(substring(text, s.at + 1, f.start - s.at), :mark),
                   '')))),
            s -> concat(s.out, substring(text, s.at + 1)))""".replace(
        ":findings", f"`{findings}`").replace(
        ":mark", "'" + mark.replace("\\", "\\\\").replace("'", "\\'") + "'"))
    out = joined.withColumn("text", F.when(F.col(blob).isNull(), F.col("text")).otherwise(clean))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(F.col(blob).isNull(), F.col("n_chars")).otherwise(
            F.length("text")).cast(kind))
    return out.select(*documents.columns)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of ``documents``: how many secrets of each base kind it holds, the digest
    of their places, and all places as text. The ledger is kept between calls."""
    found = scan(read_table(spark, data_dir, "documents"),
                 f"{job_dir(spark, data_dir, 'secret_ledger')}/findings")

    def listed(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(
            ":", F.split(f["rule"], "@")[0], f["start"], f["end"])), ",")

    base = F.array(*[F.lit(r.key) for r in BASE_RULES])
    kinds = F.transform("findings", lambda f: f["rule"])
    counts = [
        (F.size("findings") - F.size(F.array_remove(kinds, r.key))).cast("long")
        .alias(f"n_{r.kind}") for r in BASE_RULES
    ]
    return found.select(
        "doc_id", *counts,
        F.sha2(listed(F.filter("findings", lambda f: F.array_contains(base, f["rule"]))), 256)
        .alias("base_sha256"),
        listed(F.col("findings")).alias("spans"))
