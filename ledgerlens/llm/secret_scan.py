"""Find credentials in texts: known shapes, and tokens that look drawn at random.

Known shapes are assignments to a secret-like name, access key ids and long
runs of hex digits. Any other long token with a letter is
tested for randomness over the alphabet it seems to be written in: are its
characters uniform, do they switch between the halves of the alphabet as
often as chance has it, are neighbours uncorrelated, and are pairs of letters
that are common in words as rare as chance has it? Ordinary identifiers and
long words fail a test. Failing is declared with false-discovery control over all tokens
of like length, since a short token can't fail as clearly as a long one; what
doesn't fail is reported.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.stats import normal_cdf, normal_two_sided_p
from ledgerlens.llm.shared import table

#: kind: (pattern, group that must be long enough, its least length). Their order settles ties of position.
KNOWN = {
    "assign": (r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
RANDOM = "random"
TOKEN = r"(?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}"
#: Alphabets from narrow to wide; a token is held to the first that has all its characters.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "upper hex": "0123456789ABCDEF",
    "upper letters": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower letters": "abcdefghijklmnopqrstuvwxyz",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "upper": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": "0123456789abcdefghijklmnopqrstuvwxyz",
    "letters": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base62": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "+-/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz",
}
#: Pairs of letters that make up two thirds or more of the pairs in words of English, French, German and Spanish.
WORD_PAIRS = ("th he in er an re nd on en at ou ed ha to or it is hi es ng as st te et ti of le se ar nt ve al de ri ro io ic me ne ea "
              "ra ce li ch ll be ma si om ur ge ei ie sc un ht di ss au rs sp ke el ns ta la da ue qu ai eu il us em ci do ad os ca ac "
              "co pa po pr tr tu ut no na mi so lo ec ab ol id ig sh ct rt tt ni im am ir ts ee")
#: Token lengths from which on p-values are judged together.
LENGTHS = (20, 28, 40, 64, 128)
FALSE_DISCOVERIES = 0.01
_STEPS_PER_DECADE = 20


def _matches(text: Column, pattern: str, kind: str, order: int, keep) -> Column:
    """Spans ``(start, rank, kind, end, token)`` of the non-overlapping matches that ``keep`` accepts.

    Spark gives the matches but not their places; the pieces of text between
    them do.
    """
    regex = F.lit(pattern)
    parts = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, regex, F.lit(0)).alias("token"))
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,token:string>>")

    def step(acc: Column, part: Column) -> Column:
        start = acc["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["token"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"),
                        part["token"].alias("token"))
        kept = F.when(part["token"].isNotNull() & keep(part["token"]), F.array_append(acc["spans"], span))
        return F.struct(end.alias("at"), F.coalesce(kept, acc["spans"]).alias("spans"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda acc: acc["spans"])
    return F.when(F.coalesce(text.rlike(pattern), F.lit(False)), found).otherwise(none)


def known_spans(text: Column) -> list[Column]:
    """One array of spans per known shape; the least length counts after matching, as a short match still takes its place."""
    def long_enough(pattern: str, group: int, least: int):
        return lambda token: F.length(F.regexp_extract(token, pattern, group)) >= least
    return [_matches(text, pattern, kind, i, long_enough(pattern, group, least))
            for i, (kind, (pattern, group, least)) in enumerate(KNOWN.items())]


def structure_p(token: Column) -> Column:
    """Smallest p-value, corrected for four tests, that a random token would look as structured as this one."""
    p = F.lit(None).cast("double")
    for letters in reversed(ALPHABETS.values()):
        p = F.when(F.length(F.translate(token, letters, "")) == 0, _battery(token, letters)).otherwise(p)
    return p


def _battery(token: Column, letters: str) -> Column:
    size, n = len(letters), F.length(token).cast("double")
    # Uniformity: Pearson's statistic, brought to a normal score by its cube root.
    squares = F.aggregate(F.array(*[F.lit(c) for c in letters]), F.lit(0.0),
                          lambda acc, c: acc + F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0)))
    free = size - 1.0
    chi = squares * size / n - n
    uneven = (F.pow(chi / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free))
    # Runs: switches between the lower and upper half of the alphabet.
    low = size // 2
    halves = F.translate(token, letters, "0" * low + "1" * (size - low))
    ones = n - F.length(F.replace(halves, F.lit("1"), F.lit("")))
    ups, downs = [(n - F.length(F.replace(halves, F.lit(x), F.lit("")))) / 2 for x in ("01", "10")]
    mean = 2 * ones * (n - ones) / n
    spread = F.sqrt(F.greatest(mean * (mean - 1) / (n - 1), F.lit(1e-9)))
    runs = (ups + downs - mean) / spread
    # Serial correlation: neighbours' places in the alphabet, centred on its middle.
    places = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(letters), c) - F.lit((size + 1) / 2))
    products = F.aggregate(F.zip_with(F.slice(places, 1, F.length(token) - 1), F.slice(places, 2, F.length(token) - 1),
                                      lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
    serial = products / (F.sqrt(n - 1) * ((size * size - 1) / 12))
    return F.least(F.lit(1.0), 4 * F.least(normal_cdf(-uneven), normal_two_sided_p(runs), normal_two_sided_p(serial), _wordlike_p(token, letters)))


def _wordlike_p(token: Column, letters: str) -> Column:
    """Bound (Chernoff's) on the chance that a random token has as many ``WORD_PAIRS``, in either case, as this one."""
    times = {c: letters.lower().count(c) for c in letters.lower()}
    chance = sum(times.get(a, 0) * times.get(b, 0) for a, b in WORD_PAIRS.split()) / len(letters) ** 2
    if not chance:
        return F.lit(1.0)
    small, pairs = F.lower(token), F.length(token) - 1
    common = F.size(F.filter(F.sequence(F.lit(1), pairs), lambda i: F.instr(F.lit(WORD_PAIRS), small.substr(i, F.lit(2))) > 0))
    share = common / pairs
    rest = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - chance))).otherwise(0.0)
    return F.when(share > chance, F.exp(-pairs * (share * F.log(share / chance) + rest))).otherwise(1.0)


def _band(token: Column) -> Column:
    band = F.lit(0)
    for i, least in enumerate(LENGTHS[1:], 1):
        band = F.when(F.length(token) >= least, i).otherwise(band)
    return band


def _step(p: Column) -> Column:
    """p-values on a logarithmic grid, rounded up; so fine that nothing but equal grid steps is judged alike."""
    return F.floor(-F.log10(F.greatest(p, F.lit(1e-30))) * _STEPS_PER_DECADE).cast("int")


def structured_from(tokens: DataFrame, false_discoveries: float = FALSE_DISCOVERIES) -> dict[int, int]:
    """Grid step of the p-value from which tokens of each length band count as structured (Benjamini-Hochberg).

    Only counts per band and grid step are brought together, a few hundred
    numbers however many tokens there are.
    """
    counts = tokens.groupBy("band", "step").count()
    upward = Window.partitionBy("band").orderBy(F.desc("step"))
    all_of = Window.partitionBy("band")
    passed = (counts.withColumn("rank", F.sum("count").over(upward)).withColumn("of", F.sum("count").over(all_of))
              .where(F.pow(F.lit(10.0), -F.col("step") / F.lit(float(_STEPS_PER_DECADE)))
                     <= F.lit(false_discoveries) * F.col("rank") / F.col("of")))
    return {r[0]: r[1] for r in passed.groupBy("band").agg(F.min("step")).collect()}


def scan(docs: DataFrame, false_discoveries: float = FALSE_DISCOVERIES) -> DataFrame:
    """``docs`` with ``secret_spans``: all findings by position, as ``(start, rank, kind, end)`` in code points.

    A random token that touches a known shape isn't reported again. Null and
    empty texts have no findings. A column named ``secret_spans`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    free = _matches(text, TOKEN, RANDOM, len(KNOWN), lambda _: F.lit(True))
    judged = F.transform(free, lambda s: F.struct(
        s["start"].alias("start"), s["rank"].alias("rank"), s["kind"].alias("kind"), s["end"].alias("end"),
        _band(s["token"]).alias("band"), _step(structure_p(s["token"])).alias("step")))
    tokens = docs.select(F.explode(judged).alias("t")).select("t.band", "t.step")
    limits = structured_from(tokens, false_discoveries)

    def random(s: Column) -> Column:
        failed = F.lit(False)
        for band, step in limits.items():
            failed = failed | ((s["band"] == band) & (s["step"] >= step))
        return ~failed

    def plain(s: Column) -> Column:
        return F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["kind"].alias("kind"), s["end"].alias("end"))

    known = F.transform(F.concat(*known_spans(text)), plain)
    new = F.filter("judged", lambda s: random(s) & ~F.exists(
        "known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    own = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "secret_spans"))
    return docs.select(own.alias("row"), known.alias("known"), judged.alias("judged")).select(
        "row.*", F.array_sort(F.concat("known", F.transform(new, plain))).alias("secret_spans"))


def redact(docs: DataFrame, mark: str = "[SECRET]", false_discoveries: float = FALSE_DISCOVERIES) -> DataFrame:
    """``docs`` with every finding in ``text`` replaced by ``mark``, overlapping ones by a single one; no row is dropped."""
    text = F.col("text")

    def step(acc: Column, s: Column) -> Column:
        clean = F.concat(acc["out"], text.substr(acc["at"] + 1, s["start"] - acc["at"]), F.lit(mark))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= acc["at"], clean).otherwise(acc["out"]).alias("out"))

    rest = F.aggregate("secret_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                       lambda acc: F.concat(acc["out"], text.substr(acc["at"] + 1, F.length(text))))
    found = scan(docs.select("text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")), false_discoveries)
    clean = F.when(F.size("secret_spans") > 0, rest).otherwise(text)
    return found.select(F.col("row").withField("text", clean).alias("row")).select("row.*")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings of every document: counts of each known shape, a digest of their places, and all places."""
    found = scan(table(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(kind) for kind in KNOWN],
        F.sha2(_listed(F.filter("secret_spans", lambda s: s["kind"] != RANDOM)).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("secret_spans")).alias("spans"))
