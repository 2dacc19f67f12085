"""Secret scans over every version of every file, with a ledger of what has been scanned.

A version is addressed by the SHA-256 of its text. The ledger holds, for each text scanned, the rules applied to it and
the secrets found. A scan takes each distinct text once, applies the rules (by name and version) that the ledger lacks
for it, appends to the ledger, and joins the findings back to all paths that ever held the text. A later scan of the
same history therefore reads hashes only, and a changed rule scans again with that rule alone.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuespark.llm.common import add_columns, packed, stored, text_key, whole_text
from venuespark.sources.tables import read_if_exists


class Rule(NamedTuple):
    """A kind of secret: a pattern, the group that holds the secret (0: the whole match) and its least length."""

    kind: str
    pattern: str
    group: int
    min_length: int
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}/{self.version}"


# Patterns of secrets; overlapping matches of different kinds are all reported.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]+", 0, 16),
    Rule("key_block", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 30),
)
FINDINGS = "array<struct<start:int,rank:int,kind:string,end:int>>"
# A run that can't reach a rule's least length is no reason to look closer.
PROBES = {"hex": r"[0-9a-f]{16}", "access": r"AKIA[A-Z0-9]{14}"}


def _matches(rule: Rule, rank: int) -> str:
    r"""SQL for the spans of a rule in ``text``: from the lengths of each match and of the gap before it.

    \G ties each match to the end of the one before, so the gaps and matches follow each other without a hole.
    """
    quoted = rule.pattern.replace("\\", "\\\\").replace("'", "\\'")
    probe = PROBES.get(rule.kind, rule.pattern).replace("\\", "\\\\").replace("'", "\\'")
    whole = f"'\\\\G((?s:.*?))({quoted})'"
    part = {0: 2}.get(rule.group, rule.group + 2)
    lengths = [f"transform(regexp_extract_all(text, {whole}, {i}), x -> char_length(x))" for i in (1, 2, part)]
    return (f"if(array_contains(todo, '{rule.key}') and text rlike '{probe}', transform(arrays_zip({', '.join(lengths)}), "
            f"m -> struct(m.`0` as gap, m.`1` as size, m.`2` >= {rule.min_length} as good)), "
            f"cast(array() as array<struct<gap:int,size:int,good:boolean>>)) as m{rank}")


def _spans(rule: Rule, rank: int) -> str:
    """SQL for the findings of a rule: running sums of gaps and matches give the places."""
    return (f"aggregate(m{rank}, struct(0 as at, cast(array() as {FINDINGS}) as found), (a, m) -> struct("
            f"a.at + m.gap + m.size as at, if(m.good, array_append(a.found, struct(a.at + m.gap as start, {rank} as rank, "
            f"'{rule.kind}' as kind, a.at + m.gap + m.size as end)), a.found) as found), a -> a.found)")


def scan_versions(versions: DataFrame, ledger_path: str, text_column: str = "text",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row of ``versions`` with ``blob`` (SHA-256 of its text) and ``secrets`` under ``rules``.

    ``ledger_path`` is a folder that this appends to; it may not exist yet. ``secrets`` is an array of ``start``,
    ``rank`` (of the rule), ``kind`` and ``end``, in code points, by start and then rule; it is empty for texts
    without a secret. Null counts as the empty text. Input columns named ``blob`` or ``secrets`` are replaced.
    """
    spark = versions.sparkSession
    text = whole_text(text_column)
    keys = F.array(*[F.lit(r.key) for r in rules])
    blobs = versions.select(text_key(text).alias("blob"), text.alias("text"))
    ledger = read_if_exists(lambda: spark.read.parquet(ledger_path))
    if ledger is not None:
        done = ledger.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("done"))
        seen = done.where(F.size(F.array_except(keys, "done")) == 0)
        blobs = blobs.join(seen, "blob", "left_anti").dropDuplicates(["blob"]).join(done, "blob", "left")
        blobs = blobs.select("blob", "text", F.array_except(keys, F.coalesce("done", F.array().cast("array<string>"))).alias("todo"))
    else:
        blobs = blobs.dropDuplicates(["blob"]).withColumn("todo", keys)
    matched = blobs.selectExpr("blob", "todo", *[_matches(r, i) for i, r in enumerate(rules)])
    scanned = matched.select("blob", F.col("todo").alias("rules"), F.array_sort(F.expr(
        f"concat({', '.join(_spans(r, i) for i, r in enumerate(rules))})")).alias("secrets"))
    scanned.write.mode("append").parquet(ledger_path)

    wanted = [r.kind for r in rules]
    entries = spark.read.parquet(ledger_path).where("size(secrets) > 0").select("blob", "rules", F.explode("secrets").alias("s"))
    current = F.array_contains("rules", F.concat("s.kind", F.lit("/"), F.element_at(
        F.create_map(*[x for r in rules for x in (F.lit(r.kind), F.lit(str(r.version)))]), F.col("s.kind"))))
    found = (entries.where(F.col("s.kind").isin(wanted)).where(current)
             .groupBy("blob").agg(F.array_sort(F.collect_set("s")).alias("secrets")))
    # Read from a table, the findings bring no partitioning along, so the join can divide a text with very many copies.
    rows = packed(versions, blob=text_key(text)).join(stored(found), "blob", "left")
    return add_columns(rows, "row", blob=F.lower(F.hex("blob")),
                       secrets=F.coalesce("secrets", F.expr(f"cast(array() as {FINDINGS})")))
