"""Secrets in documents: passwords, access keys, hexadecimal keys and random-looking tokens.

Three patterns find secrets by their form.  A battery of randomness tests adds tokens that no
pattern names: a generated key looks like independent draws from its alphabet, written text does
not.  Everything runs as Spark SQL expressions; texts are scanned once and only the matches found
are shuffled.  Each match is a row, so a text may hold any number of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelink.llm.tables import saved, text_of
from pricelink.sources.tables import read_table

# Kinds in the order in which spans with the same start are listed.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
TOKEN = r"[A-Za-z0-9+/_-]{20,}={0,2}"
KINDS = ("assign", "access", "hex", "random")
RANDOM = 3  # the last kind, at first all tokens that may look random
ASSIGN_LENGTH = 8

FALSE_DISCOVERIES = 0.05
# Lengths from which a class of tokens starts; each class controls its own false discoveries,
# because the tests tell written text from keys more easily the longer a token is.
LENGTH_CLASSES = (20, 28, 40, 64, 128)
# Alphabets by encoding: the pattern of a token, its number of symbols.
ENCODINGS = (("hex", r"^([0-9a-f]+|[0-9A-F]+)$", 16), ("base32", r"^[A-Z2-7]+=*$", 32), ("base64", r"", 64))


def _matches(text: Column, pattern: str) -> Column:
    """All matches in ``text`` from left to right: ``hit`` and how many characters lie between it and the one before."""
    found = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit")))
    return F.when(text.rlike(pattern), F.filter(found, lambda s: s["hit"].isNotNull()))


def _spans(found: DataFrame) -> DataFrame:
    """``row, kind, start, end, hit``: a row for each match in the arrays of ``found``, with its place in the text."""
    every = found.select("row", F.explode(F.array(*[F.struct(F.lit(i).alias("kind"), F.col(k).alias("matches")) for i, k in enumerate(KINDS)])).alias("k"))
    matches = every.select("row", "k.kind", F.posexplode("k.matches").alias("at", "m")).select("row", "kind", "at", "m.*")
    so_far = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.length("hit")).over(so_far).cast("int")
    placed = matches.select("row", "kind", (end - F.length("hit")).alias("start"), end.alias("end"), "hit")
    return placed.where((F.col("kind") != 0) | (F.length(F.regexp_extract("hit", ASSIGN, 2)) >= ASSIGN_LENGTH))


def _apart(spans: DataFrame) -> DataFrame:
    """The tokens among ``spans`` that overlap no match of the other patterns."""
    token = F.col("kind") == RANDOM
    before = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reach, next_start = F.max(F.when(~token, F.col("end"))).over(before), F.min(F.when(~token, F.col("start"))).over(after)
    marked = spans.withColumn("reach", reach).withColumn("next", next_start)
    return marked.where(token & (F.coalesce("reach", F.lit(0)) <= F.col("start")) & (F.col("next").isNull() | (F.col("next") >= F.col("end")))).drop("reach", "next")


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of a standard normal variable, to about four decimals."""
    z = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * F.pow(z, F.lit(3))))


def randomness(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``encoding`` and ``p``: the chance that a random string in the encoding looks
    at least as regular as ``hit``.

    Three tests are combined by Fisher's method: chi-squared of the symbol counts against equal
    use of the alphabet, the number of runs of one character class (lower, upper, digit, sign),
    and the correlation of neighbouring characters.
    """
    n = F.length("hit")
    encoding = F.coalesce(*[F.when(F.col("hit").rlike(p), F.lit(e)) for e, p, _ in ENCODINGS])
    symbols = F.coalesce(*[F.when(F.col("encoding") == e, F.lit(float(k))) for e, _, k in ENCODINGS])
    chars = F.split("hit", "")
    base = (tokens.withColumn("encoding", encoding).withColumn("symbols", symbols)
            .withColumn("chars", F.filter(chars, lambda c: c != ""))
            .withColumn("codes", F.transform("chars", lambda c: F.ascii(c).cast("double")))
            .withColumn("classes", F.transform("chars", lambda c: F.when(c.rlike("[a-z]"), 0).when(c.rlike("[A-Z]"), 1)
                                               .when(c.rlike("[0-9]"), 2).otherwise(3))))
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + x)
    squares = total(F.transform(F.array_distinct("chars"), lambda c: F.pow(
        F.size(F.filter("chars", lambda x: x == c)).cast("double"), F.lit(2))))
    k = F.col("symbols")
    chi = (k / n * squares - n - (k - 1)) / F.sqrt(2 * (k - 1))
    # Chance that two independent characters are of one class: 6/16 digits and 10/16 letters in
    # hexadecimal, 6/32 and 26/32 in base32, 26, 26, 10 and 2 of 64 in base64.
    same = (F.when(F.col("encoding") == "hex", (6 * 6 + 10 * 10) / 256)
            .when(F.col("encoding") == "base32", (6 * 6 + 26 * 26) / 1024).otherwise((26 * 26 * 2 + 10 * 10 + 2 * 2) / 4096))
    pairs = lambda a, f: F.zip_with(F.slice(a, F.lit(1), n - 1), F.slice(a, F.lit(2), n - 1), f)
    equal = total(pairs("classes", lambda a, b: (a == b).cast("double")))
    runs = (equal - (n - 1) * same) / F.sqrt((n - 1) * same * (1 - same))
    mean = total("codes") / n
    spread = total(F.transform("codes", lambda c: F.pow(c - mean, F.lit(2))))
    joint = total(pairs("codes", lambda a, b: (a - mean) * (b - mean)))
    serial = F.abs(F.when(spread > 0, joint / spread).otherwise(1.0)) * F.sqrt(n)
    fisher = -2 * (F.log(_upper_tail(chi)) + F.log(_upper_tail(runs)) + F.log(F.least(F.lit(1.0), 2 * _upper_tail(serial))))
    # Upper tail of a chi-squared variable with six degrees of freedom.
    half = fisher / 2
    return base.withColumn("p", F.exp(-half) * (1 + half + half * half / 2)).drop("symbols", "chars", "codes", "classes")


def random_tokens(tokens: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """The rows of ``tokens`` (with ``hit``) that look random.

    Tokens of letters in one case, or of digits, are words or numbers and never count.  Among the
    rest, those found too regular are set aside by the Benjamini-Hochberg rule at ``rate``, for
    each length class by itself.  The rule needs only how many tokens fall in each of 400 steps
    of ``p``.
    """
    has = F.col("hit").rlike
    mixed = has("[0-9]") & has("[A-Za-z]") | has("[a-z]") & has("[A-Z]")
    tested = randomness(tokens.where(mixed))
    step = F.least(F.lit(399), F.floor(-10 * F.log(F.greatest("p", F.lit(1e-17)))).cast("int"))
    long = F.length("hit")
    of_class = sum((F.when(long >= n, 1).otherwise(0) for n in LENGTH_CLASSES[1:]), F.lit(0))
    tested = saved(tested.withColumn("step", step).withColumn("length_class", of_class))
    counts = tested.groupBy("length_class", "step").agg(F.count(F.lit(1)).alias("n"))
    ordered = Window.partitionBy("length_class").orderBy(F.desc("step"))
    bounds = (counts.withColumn("rank", F.sum("n").over(ordered))
              .withColumn("all", F.sum("n").over(Window.partitionBy("length_class")))
              .where(F.exp(-F.col("step") / 10) <= rate * F.col("rank") / F.col("all"))
              .groupBy("length_class").agg(F.min("step").alias("regular_from")))
    return (tested.join(F.broadcast(bounds), "length_class", "left")  # one row per length class
            .where("regular_from IS NULL OR step < regular_from").drop("step", "length_class", "regular_from"))


def secrets(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex``, the secrets that
    the patterns find; ``base_sha256``, a digest of their spans; ``n_random``, further tokens that
    look random; and ``spans``, all of them as ``kind:start:end`` joined by commas, in order of
    start.  Positions count characters, the end is exclusive.  A missing text has no secrets.  Repeated
    rows and rows without a ``doc_id`` each have their own.
    """
    text = text_of(docs)
    found = docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                        *[_matches(text, p).alias(k) for k, p in zip(KINDS, (ASSIGN, ACCESS, HEX, TOKEN))])
    found = saved(found)  # from here on a row keeps its number
    spans = saved(_spans(found))
    listed = spans.where(F.col("kind") != RANDOM).unionByName(random_tokens(_apart(spans)).select(spans.columns))
    name = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1)
    count = lambda i: F.count(F.when(F.col("kind") == i, 1)).alias(f"n_{KINDS[i]}")
    of_row = listed.groupBy("row").agg(*map(count, range(len(KINDS))), F.array_sort(F.collect_list(F.struct(
        "start", "kind", F.concat_ws(":", name, "start", "end").alias("span")))).alias("listed"))
    joined = lambda a: F.coalesce(F.array_join(a["span"], ","), F.lit(""))
    return found.select("doc_id", "row").join(of_row, "row", "left").select(
        "doc_id", *[F.coalesce(f"n_{k}", F.lit(0).cast("long")).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(joined(F.filter("listed", lambda x: x["kind"] != RANDOM)), 256).alias("base_sha256"),
        F.coalesce("n_random", F.lit(0).cast("long")).alias("n_random"), joined(F.col("listed")).alias("spans"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the ``documents`` table."""
    return secrets(read_table(spark, folder, "documents"))
