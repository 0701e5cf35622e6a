"""Find personal data and secrets in texts, also in forms that no pattern describes.

Patterns with exact checks find e-mail addresses, IP addresses, card and phone
numbers.  These, and keys of well-known forms, are the seeds of a search for
further identifiers.  Each text is also cut into tokens that look like
identifiers, and each token stands in contexts: the words and signs around
it.  A context that nearly always holds seeds of one kind vouches for its other
tokens; tokens that are vouched for count as known in the next round, so that
further contexts can earn trust.

All of it is column expressions, joins and grouping.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clearwell.session import work_area
from clearwell.sources.tables import read_table

# A match starts at the end of the last one or where its first run of characters
# starts, and runs are never given back, so long runs take linear time.
_AFTER_LAST = r"(?:\G|(?<![%s]))"
EMAIL = _AFTER_LAST % "A-Za-z0-9._%+-" + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = _AFTER_LAST % "0-9" + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
PATTERNS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}
#: What a text must hold to be searched, where that is quick to see; other patterns need a digit.
SIGNS = {EMAIL: "@", IP: r"[0-9]\.[0-9]", PHONE: r"\+[0-9]"}
#: A number of at most 255, whatever zeros it starts with.
BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: Keys that name themselves: access key ids, and hexadecimal digests.
SECRET = r"AKIA[0-9A-Z]{16}|(?=[0-9]*[a-f])(?=[a-f]*[0-9])[0-9a-f]{16,128}"
KINDS = (*PATTERNS, "secret")

#: Numbers with blanks in them, or runs of these characters with a digit.
TOKEN = PHONE + "|" + CARD + r"(?!\.?[A-Za-z0-9@_%+/-])" + r"|(?<![A-Za-z0-9@._%+/-])[A-Za-z@._%+/-]*+[0-9][A-Za-z0-9@._%+/-]*+"
SHORTEST_TOKEN = 6
#: A context has up to three words or signs, within so many characters.
NEAR = 60
WORD = r"\p{L}+|[^\s\p{L}0-9]"

#: Share of known tokens from which a context, or a token, is trusted.
TRUST = 0.9
#: Tokens of average kinds added to each context, so that few seeds prove little.
PRIOR_TOKENS = 10
ROUNDS = 3

SPANS = "array<struct<start:int,end:int>>"
BLOCK = 1000


def _once(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function`` of a value that is computed once, however often the function names it."""
    return F.get(F.transform(F.array(value), function), 0)


def _running_totals(lengths: Column) -> Column:
    """Totals of an array up to each element; in blocks, so that long arrays are not copied per element."""
    add = lambda totals, x: F.concat(totals, F.array(F.element_at(totals, -1) + x))
    zero = F.array(F.lit(0))

    def joined(within: Column) -> Column:
        before = F.aggregate(within, zero, lambda totals, block: add(totals, F.element_at(block, -1)))
        return F.flatten(F.zip_with(
            within, F.slice(before, 1, F.size(within)), lambda totals, past: F.transform(F.slice(totals, 2, BLOCK), lambda t: t + past)))

    starts = F.sequence(F.lit(1), F.size(lengths), F.lit(BLOCK))
    return _once(F.transform(starts, lambda at: F.aggregate(F.slice(lengths, at, BLOCK), zero, add)), joined)


def find_matches(text: Column, pattern: str) -> Column:
    """Array of (value, start, end, before, after) of a pattern's matches, leftmost and not overlapping.

    Positions count code points.  ``before`` and ``after`` are the ends of the text between this
    match and its neighbours.
    """
    near = "array<struct<value:string,start:int,end:int,before:string,after:string>>"

    def placed(values: Column, gaps: Column) -> Column:
        before = F.slice(gaps, 1, F.size(values))
        ends = _once(F.zip_with(before, values, lambda gap, value: F.length(gap) + F.length(value)), _running_totals)
        found = F.arrays_zip(values.alias("v"), ends.alias("e"), before.alias("b"), F.slice(gaps, 2, F.size(values)).alias("a"))
        return F.transform(found, lambda m: F.struct(
            m["v"].alias("value"), (m["e"] - F.length(m["v"])).alias("start"), m["e"].alias("end"),
            F.right(m["b"], F.lit(NEAR)).alias("before"), F.left(m["a"], F.lit(NEAR)).alias("after"))).cast(near)

    searched = F.when(text.rlike(SIGNS.get(pattern, "[0-9]")), text)
    return _once(F.regexp_extract_all(searched, F.lit(pattern), F.lit(0)), lambda values: F.when(
        F.size(values) > 0, _once(F.split(text, pattern), lambda gaps: placed(values, gaps))).otherwise(F.array().cast(near)))


def is_valid(value: Column, kind: str) -> Column:
    """Whether a match of a kind's pattern passes the kind's check."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"\A{BYTE}(?:\.{BYTE}){{3}}\z")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def find_kind(text: Column, kind: str) -> Column:
    """Array of (start, end) of a base kind."""
    passed = F.filter(find_matches(text, PATTERNS[kind]), lambda m: is_valid(m["value"], kind))
    return F.transform(passed, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))).cast(SPANS)


def known_kind(value: Column) -> Column:
    """Kind of the seed that a whole token is, or NULL."""
    kind = F.when(value.rlike(rf"\A(?:{SECRET})\z"), "secret")
    for name, pattern in PATTERNS.items():
        kind = kind.when(value.rlike(rf"\A(?:{pattern})\z") & is_valid(value, name), name)
    return kind


def _contexts(before: Column, after: Column) -> Column:
    """Contexts of a token: three words before it, two before it, and one on each side."""
    def around(left: Column) -> Column:
        last = lambda n: F.when(F.size(left) >= n, F.concat(F.array_join(F.slice(left, -n, n), " "), F.lit(" _")))
        both = F.concat(last(1), F.lit(" "), F.get(words(after), F.lit(0)))
        return F.filter(F.array(last(3), last(2), both), lambda c: c.isNotNull())

    words = lambda text: F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))
    return _once(words(before), around)


def find_tokens(text: Column) -> Column:
    """Array of (value, start, end, kind, contexts) of a text's tokens that look like identifiers."""
    def token(m: Column, value: Column) -> Column:
        return F.struct(
            value.alias("value"), m["start"].alias("start"), (m["start"] + F.length(value)).alias("end"),
            known_kind(value).alias("kind"), _contexts(m["before"], m["after"]).alias("contexts"))

    tokens = F.transform(find_matches(text, TOKEN), lambda m: _once(F.regexp_replace(m["value"], r"[@._%+/-]++\z", ""), lambda value: token(m, value)))
    return F.filter(tokens, lambda t: F.length(t["value"]) >= SHORTEST_TOKEN)


def trusted_tokens(tokens: DataFrame, folder: str, rounds: int = ROUNDS, trust: float = TRUST, prior_tokens: int = PRIOR_TOKENS) -> DataFrame:
    """(value, kind) of tokens without a kind that their contexts vouch for.

    ``tokens`` has value, kind (or NULL) and contexts, once or more per token.
    A context's score for a kind is the share of its different tokens that are
    known to be of that kind, with ``prior_tokens`` more in which all kinds have
    their usual shares.  A token's score is the chance that not all of its trusted
    contexts are wrong.  Both are trusted from ``trust`` on.  Each round's
    results are written under ``folder``.
    """
    spark = tokens.sparkSession
    links = f"{folder}/links"
    tokens.select("value", "kind", F.explode("contexts").alias("context")).distinct().write.parquet(links)
    links = spark.read.parquet(links)
    usual = tokens.select("value", "kind").distinct().groupBy("kind").count().collect()
    total = sum(r["count"] for r in usual)
    usual = {r["kind"]: r["count"] / total for r in usual if r["kind"]}
    found = spark.createDataFrame([], "value string, found string")
    for turn in range(rounds if usual else 0):
        known = links.join(found, "value", "left").withColumn("kind", F.coalesce("kind", "found"))
        shares = [(F.count_if(F.col("kind") == kind) + prior_tokens * share) / (F.count("*") + prior_tokens) for kind, share in usual.items()]
        best = F.greatest(*[F.struct(share.alias("share"), F.lit(kind).alias("found")) for kind, share in zip(usual, shares)]) if len(usual) > 1 else F.struct(shares[0].alias("share"), F.lit([*usual][0]).alias("found"))
        trusted = known.groupBy("context").agg(best.alias("best")).select("context", "best.*").where(F.col("share") >= trust)
        doubt = F.exp(F.sum(F.log(1 - F.col("share") + 1e-12)))
        vouched = links.where("kind IS NULL").join(trusted, "context").groupBy("value", "found").agg((1 - doubt).alias("score"))
        chosen = vouched.groupBy("value").agg(F.max(F.struct("score", "found")).alias("best")).where(F.col("best.score") >= trust)
        chosen.select("value", "best.found").write.parquet(f"{folder}/round{turn}")
        found = spark.read.parquet(f"{folder}/round{turn}")
    return found.select("value", F.col("found").alias("kind"))


def find_personal_data(documents: DataFrame, rounds: int = ROUNDS, trust: float = TRUST, prior_tokens: int = PRIOR_TOKENS) -> DataFrame:
    """One row per document: ``doc_id``, an array of (start, end) for each base kind, and ``others``.

    ``others`` holds (kind, start, end) of secrets and of the tokens that
    their contexts give away, where no base span lies.  Positions count code
    points from 0 and ends are exclusive.  NULL and empty texts have no
    spans, repeated rows each give their own row, and other columns are ignored.
    """
    spark = documents.sparkSession
    folder = work_area(spark, "personal-data")
    text = F.coalesce("text", F.lit(""))
    # Row numbers are stored, so a lost task can't change them later.
    base = [find_kind(text, kind).alias(kind) for kind in PATTERNS]
    rows = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), *base, find_tokens(text).alias("tokens"))
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    tokens = rows.select("row", F.explode("tokens").alias("token")).select("row", "token.*")
    found = trusted_tokens(tokens, folder, rounds, trust, prior_tokens)
    unseen = tokens.where("kind IS NULL").select("row", "value", "start", "end").join(found, "value")
    secrets = tokens.where("kind = 'secret'").select("row", "value", "start", "end", "kind")
    added = secrets.unionByName(unseen).groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("others"))

    taken = F.concat(*PATTERNS)
    free = lambda o: ~F.exists(taken, lambda s: (s["start"] < o["end"]) & (o["start"] < s["end"]))
    others = F.when(F.col("others").isNotNull(), F.filter("others", free)).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int>>"))
    return rows.drop("tokens").join(added, "row", "left").select("doc_id", *PATTERNS, others.alias("others"))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and secrets in each document, as counts and places."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    texts = lambda spans, kind: F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))
    base = F.concat(*[texts(F.col(kind), kind) for kind in PATTERNS])

    def every(kind: str) -> Column:
        others = F.transform(F.filter("others", lambda o: o["kind"] == kind), lambda o: F.struct(o["start"], o["end"])).cast(SPANS)
        return texts(F.array_sort(F.concat(kind, others) if kind in PATTERNS else others), kind)

    return found.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"), F.array_join(F.concat(*map(every, KINDS)), ",").alias("spans"))
