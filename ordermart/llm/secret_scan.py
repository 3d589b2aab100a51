"""Find secrets in texts with built-in functions only: known forms by pattern, others by how random they look.

Two character Markov models are compared for every long run of key characters: one of random strings,
one of ordinary identifiers. Both are counts of neighbouring characters from labelled samples; the
logarithm of their ratio is one weight per pair of characters, and a string's log-likelihood ratio
is the sum of its pairs' weights.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Known forms in the order that decides ties: name, pattern, group that holds the secret, its least length.
FORMS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: Runs of so many key characters are judged by the Markov models.
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
IDENTIFIER = r"[A-Za-z0-9+/_=-]{6,}"
#: A string counts as random if it is exp(MIN_LOG_RATIO) times as likely under that model.
MIN_LOG_RATIO = 12.0
#: The models are fitted on the strings of about so many texts, drawn by a hash.
FIT_TEXTS = 5_000
CODES = 128
KEY_CHARACTERS = 66


def _let(value: Column, use) -> Column:
    """`use` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running_sums(numbers: Column) -> Column:
    """Sum of an array up to and with each element.

    Adding to an array copies it, so sums are taken within blocks, as many as a block has elements, from the sum of
    all blocks before on.
    """
    total = lambda part: F.aggregate(part, F.lit(0), lambda a, b: a + b)
    sums = lambda part, start: F.aggregate(part, F.array(start), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))
    width = F.ceil(F.sqrt(F.size(numbers))).cast("int")
    blocks = F.transform(F.sequence(F.lit(1), F.size(numbers), width), lambda i: F.slice(numbers, i, width))
    join = lambda blocks: _let(sums(F.transform(blocks, total), F.lit(0)), lambda starts: F.flatten(F.transform(
        blocks, lambda block, i: F.slice(sums(block, F.element_at(starts, i + 1)), F.lit(2), F.size(block)))))
    return F.when(F.size(numbers) > 0, _let(blocks, join)).otherwise(F.array().cast("array<int>"))


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost matches that don't overlap: array of start, end (code points, end exclusive) and the group's text."""
    lengths = lambda parts: F.transform(parts, F.length)
    every = lambda n: F.regexp_extract_all(text, F.lit(pattern), F.lit(n))
    # from each match's end to the next one's: what lies between them and the match itself
    found = _let(lengths(every(0)), lambda hits: _let(
        _let(F.zip_with(F.slice(lengths(F.split(text, pattern, -1)), 1, F.size(hits)), hits, lambda a, b: a + b), running_sums),
        lambda ends: F.zip_with(
            F.zip_with(ends, hits, lambda end, length: F.struct((end - length).alias("start"), end.alias("end"))), every(group),
            lambda m, value: F.struct(m["start"].alias("start"), m["end"].alias("end"), value.alias("value")))))
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))


def character_pairs(samples: DataFrame) -> DataFrame:
    """Counts of neighbouring characters, as codes, in the columns value and random (boolean) of `samples`."""
    codes = samples.select("random", F.transform(F.split("value", ""), F.ascii).alias("codes"))
    pair = F.transform(F.sequence(F.lit(2), F.size("codes")), lambda i: F.element_at("codes", i - 1) * CODES + F.element_at("codes", i))
    return codes.filter(F.size("codes") > 1).select("random", F.explode(pair).alias("pair")).groupBy("random", "pair").count()


def fit_pair_weights(samples: DataFrame) -> list[float]:
    """Log-ratio of each pair of characters: how much likelier it is in random strings than in identifiers.

    Random strings are smoothed towards equally likely characters, so their model also works without a
    sample; identifiers towards how often each character stands in them.
    """
    counts = {True: {}, False: {}}
    for row in character_pairs(samples).collect():  # at most two rows for each pair of characters
        counts[row.random][row.pair] = row["count"]
    sums = lambda kind, side: [sum(counts[kind].get(p, 0) for p in range(*side(c))) for c in range(CODES)]
    firsts = {kind: sums(kind, lambda a: (a * CODES, (a + 1) * CODES)) for kind in counts}
    seconds = sums(False, lambda b: (b, CODES * CODES, CODES))
    even = 1 / KEY_CHARACTERS
    usual = [(n + 0.5) / (sum(seconds) + 0.5 * KEY_CHARACTERS) for n in seconds]

    def chance(kind: bool, pair: int, weight: float) -> float:
        first, second = divmod(pair, CODES)
        return (counts[kind].get(pair, 0) + weight * (even if kind else usual[second])) / (firsts[kind][first] + weight)

    return [round(math.log(chance(True, p, 100.0) / chance(False, p, 5.0)), 4) for p in range(CODES * CODES)]


def log_ratio(value: Column, weights: list[float]) -> Column:
    """Log-likelihood ratio of an ASCII string, random against ordinary."""
    table = F.split(F.lit(",".join(map(str, weights))), ",").cast("array<double>")
    codes = F.transform(F.split(value, ""), F.ascii)
    return F.aggregate(codes, F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("last")), lambda a, code: F.struct(
        (a["sum"] + F.when(a["last"] > 0, F.element_at(table, a["last"] * CODES + code + 1)).otherwise(0.0)).alias("sum"),
        code.alias("last")))["sum"]


def labelled_strings(docs: DataFrame) -> DataFrame:
    """Samples for the models: values of known forms are random strings, other long words identifiers."""
    text = F.coalesce("text", F.lit(""))
    known = F.concat(*(F.transform(matches(text, pattern, group), lambda m: m["value"]) for _, pattern, group, _ in FORMS))
    strings = docs.select(known.alias("known"), F.regexp_extract_all(text, F.lit(IDENTIFIER), F.lit(0)).alias("words"))
    random = strings.select(F.explode("known").alias("value"), F.lit(True).alias("random")).filter(F.length("value") >= 16)
    plain = strings.select(F.explode(F.filter("words", lambda w: ~F.exists("known", lambda k: k.contains(w)))).alias("value"), F.lit(False).alias("random"))
    return random.unionByName(plain)


def find_secrets(docs: DataFrame, weights: list[float]) -> DataFrame:
    """For each row of `docs` doc_id and secrets, an array of start, rank, kind and end in order of place.

    Kinds are those of FORMS and `random`, for runs outside them that look random. A null text has none;
    other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))

    def form(rank: int) -> Column:
        name, pattern, group, least = FORMS[rank]
        long_enough = F.filter(matches(text, pattern, group), lambda m: F.length(m["value"]) >= least)
        return F.transform(long_enough, lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(name).alias("kind"), m["end"].alias("end")))

    found = docs.select("doc_id", F.concat(*map(form, range(len(FORMS)))).alias("known"), matches(text, CANDIDATE).alias("runs"))
    outside = F.filter("runs", lambda r: ~F.exists("known", lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])))
    random = F.filter(outside, lambda r: log_ratio(r["value"], weights) >= MIN_LOG_RATIO)
    others = F.transform(random, lambda r: F.struct(
        r["start"].alias("start"), F.lit(len(FORMS)).alias("rank"), F.lit("random").alias("kind"), r["end"].alias("end")))
    return found.select("doc_id", F.array_sort(F.concat("known", others)).alias("secrets"))


def document_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Secrets in all documents of the folder `source`.

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (of the spans of known forms) and spans, where a
    span is kind:start:end and spans are comma-joined by start.
    """
    docs = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text")
    share = min(1.0, FIT_TEXTS / max(1, docs.count()))
    sample = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    found = find_secrets(docs, fit_pair_weights(labelled_strings(sample)))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("secrets", lambda s: s["rank"] < len(FORMS))
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(of_kind(kind) for kind, *_ in FORMS), F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
