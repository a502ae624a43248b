"""Finding credentials in texts, and linking the parts of one credential.

Some secrets show by themselves: assigned passwords and tokens, access key
ids, long hexadecimal strings.  Others look like any word: a bare mixed string
may be a signing key, ``login: anna`` a user name, a URL a service to log in
to.  Such weak candidates are reported only when what completes them stands
nearby, found by joining the parts of each text as intervals.  Everything is
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.llm.storage import saved

# Strings that are reported wherever they stand, and the least length that counts (of the value, for assign).
STRONG = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
# Strings that need company: a bare signing key, a user or client name, an address to log in to.
WEAK = {
    "key": (r"(?<![A-Za-z0-9/+])(?=[a-z0-9/+]*[A-Z])(?=[A-Z0-9/+]*[a-z])(?=[A-Za-z/+]*[0-9])([A-Za-z0-9/+]{40,})", 40),
    "account": (r"""(?i:user(?:_?name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?((?![0-9a-f]{24}|[A-Za-z0-9/+]{40})[A-Za-z0-9_.@+-]+)""", 3),
    "endpoint": (r"((?:https?|ftps?|ssh|amqps?|redis|mongodb|mysql|postgres(?:ql)?|jdbc:[a-z]{1,20})://[A-Za-z0-9_.~:/?#@!$&*+,;=%-]+)", 10),
}
KINDS = {**STRONG, **WEAK}
# What every match of a kind contains; finding that first is much faster.
ALWAYS = {"access": "AKIA", "endpoint": "://"}
# What each kind is a part of, and which other parts a weak kind needs beside it.
ROLE = {"assign": "secret", "hex": "secret", "key": "secret", "access": "identity", "account": "identity", "endpoint": "endpoint"}
NEEDS = {"key": ["identity"], "account": ["secret"], "endpoint": ["identity", "secret"]}


def _matches(text: Column, kind: str) -> Column:
    """Every match of a kind as (characters before it since the last match, its length, whether it is long enough)."""
    pattern, least = KINDS[kind]
    whole, value = (F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) for group in (0, 1))
    found = F.zip_with(
        F.arrays_zip(whole.alias("whole"), value.alias("value")), F.split(text, pattern, -1),
        lambda match, gap: F.struct(
            F.length(gap).alias("gap"), F.length(match["whole"]).alias("length"), (F.length(match["value"]) >= least).alias("long")
        ),
    )
    # split() gives one piece more than there are matches: the text after the last one.
    found = F.filter(found, lambda m: m["length"].isNotNull())
    return F.when(text.contains(ALWAYS.get(kind, "")) & text.rlike(pattern), found).otherwise(F.array().cast("array<struct<gap:int,length:int,long:boolean>>"))


def _parts(rows: DataFrame) -> DataFrame:
    """``(row, doc_id, place, kind, start, end)`` of every match that is long enough, in code points."""
    kinds = F.array(*(F.struct(F.lit(i).alias("place"), F.lit(k).alias("kind"), F.col(k).alias("found")) for i, k in enumerate(KINDS)))
    each = rows.select("row", "doc_id", F.explode(kinds).alias("k")).where(F.size("k.found") > 0)
    each = each.select("row", "doc_id", "k.place", "k.kind", F.posexplode("k.found").alias("n", "m"))
    so_far = Window.partitionBy("row", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("m.gap").cast("long") + F.col("m.length")).over(so_far)
    return each.select("*", end.alias("end")).where("m.long").select(
        "row", "doc_id", "place", "kind", (F.col("end") - F.col("m.length")).alias("start"), "end"
    )


def _with_company(parts: DataFrame, reach: int) -> DataFrame:
    """The weak parts that have all they need within ``reach`` characters.

    Texts are cut into scopes of ``reach`` characters.  A scope keeps, for
    each role, how far right its parts go and how far left they begin; that
    decides whether an interval that enters the scope meets one of them, so a
    scope with thousands of parts joins as a single row.
    """
    role = F.create_map(*(F.lit(x) for pair in ROLE.items() for x in pair))
    needs = F.create_map(*(x for k, roles in NEEDS.items() for x in (F.lit(k), F.array(*map(F.lit, roles)))))
    scopes = lambda start, end: F.explode(F.sequence(F.floor(start / reach), F.floor(end / reach))).alias("scope")
    start, end = F.col("start"), F.col("end")
    held = (
        parts.select("row", role[F.col("kind")].alias("need"), "start", "end", scopes(start, end))
        .groupBy("row", "need", "scope").agg(F.min("start").alias("first"), F.max("end").alias("last"))
    )
    weak = parts.where(F.col("kind").isin(*NEEDS)).withColumn("needs", needs[F.col("kind")])
    asked = weak.withColumn("need", F.explode("needs")).select("*", scopes(F.greatest(start - reach, F.lit(0)), end + reach))
    near = (F.col("last") >= start - reach) & (F.col("first") <= end + reach)
    met = asked.join(held, ["row", "need", "scope"]).where(near)
    complete = met.groupBy(*parts.columns, "needs").agg(F.count_distinct("need").alias("met"))
    return complete.where(F.col("met") == F.size("needs")).select(*parts.columns)


def find_credentials(docs: DataFrame, reach: int = 256) -> DataFrame:
    """``(doc_id, strong, spans)`` for every row of ``docs (doc_id, text)``.

    Both are arrays of ``(start, place, kind, end)`` in the order of the text,
    then of ``KINDS``; positions are code points, ends exclusive.  ``strong``
    holds the kinds of ``STRONG``.  ``spans`` adds weak candidates: a bare key
    within ``reach`` characters of an identity (an access key id or a user
    name), a user name near a secret, a URL near both.

    Matches of one kind don't overlap, those of different kinds may.  NULL and
    empty texts give empty arrays; repeated rows are searched each on its own,
    also when ``doc_id`` is NULL; other columns are not read.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select("doc_id", text.alias("text"))
    rows = saved(
        texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", *(_matches(F.col("text"), k).alias(k) for k in KINDS)),
        "credential-matches",
    )
    silent = F.lit(True)
    for kind in KINDS:
        silent &= F.size(kind) == 0
    parts = saved(_parts(rows.where(~silent)), "credential-parts")
    reported = parts.where(F.col("kind").isin(*STRONG)).unionByName(_with_company(parts, reach))
    spans = F.sort_array(F.collect_list(F.struct("start", "place", "kind", "end")))
    found = reported.groupBy("row").agg(spans.alias("spans"))
    return (
        rows.select("row", "doc_id").join(found, "row", "left")
        .select("doc_id", F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)).alias("spans"))
        .select("doc_id", F.filter("spans", lambda s: s["kind"].isin(*STRONG)).alias("strong"), "spans")
    )


def written_out(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
