"""Finding credentials in text: known shapes, and random strings told apart by Markov models.

Two character models, one of random strings and one of ordinary identifiers, are trained from
labelled samples.  A long token is reported when the random model explains its character pairs
better by ``MIN_LOG_RATIO``.  Assignments, access keys and long hex runs are found by shape.

Everything runs as DataFrame expressions, without shuffling documents.  Defined cases: null text
is empty text; a document without findings has an empty list; repeated rows are scanned alike;
other columns are kept.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import let
from tidemark.sources.tables import read_table

# Shapes of credentials: pattern, and the group that must have MIN_VALUE characters, if any.  The
# value of an assignment is matched whole and judged afterwards, so that a short value is passed
# over rather than searched for another start.
SHAPES = {
    "assign": (r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
               r"([A-Za-z0-9+/_.=-]+)", 2),
    "access": (r"AKIA[A-Z0-9]{12,}", None),
    "hex": (r"[0-9a-f]{32,}", None),
}
MIN_VALUE = 8
RANDOM = "random"
# Tokens long enough for their character pairs to tell.
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Natural log of how much likelier the random model must be; about one false report in e^10.
MIN_LOG_RATIO = 10.0

# Bound on the labelled documents whose words train the model of ordinary identifiers, and the
# number of random strings that train the other one.
TRAINING_DOCUMENTS = 200
RANDOM_STRINGS = 3000

SPANS = "array<struct<start:int,end:int,match:string>>"
# Matches are placed in blocks of this many, so that long texts take near linear time.
BLOCK = 256


def match_spans(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches of ``pattern`` with their code-point offsets.

    The pieces between matches and the matches themselves give every offset by adding lengths.
    """
    step = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1),
                      lambda match, gap: F.struct(F.coalesce(F.length(gap), F.lit(0)).alias("gap"),
                                                  match.alias("match")))
    steps = F.filter(step, lambda s: s["match"].isNotNull())

    def place(block: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

        def add(done: Column, s: Column) -> Column:
            begin = done["at"] + s["gap"]
            end = begin + F.length(s["match"])
            span = F.struct(begin.alias("start"), end.alias("end"), s["match"].alias("match"))
            return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))
        return F.aggregate(block, start, add)

    def shift(spans: Column, by: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(
            (s["start"] + by).alias("start"), (s["end"] + by).alias("end"), s["match"].alias("match")))

    def place_blocks(steps: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(steps), F.lit(1)), F.lit(BLOCK))
        return F.transform(starts, lambda i: place(F.slice(steps, i, F.lit(BLOCK))))

    joined = F.aggregate(
        let(steps, place_blocks), F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("parts")),
        lambda done, b: F.struct((done["at"] + b["at"]).alias("at"),
                                 F.concat(done["parts"], F.array(shift(b["spans"], done["at"]))).alias("parts")),
        lambda done: F.flatten(done["parts"]))
    return F.when(text.rlike(pattern), joined).otherwise(F.array().cast(SPANS))


def shape_spans(text: Column, kind: str) -> Column:
    """Matches of one credential shape, without assignments of short values."""
    pattern, group = SHAPES[kind]
    spans = match_spans(text, pattern)
    if group is None:
        return spans
    return F.filter(spans, lambda s: F.length(F.regexp_extract(s["match"], pattern, group)) >= MIN_VALUE)


def random_strings(spark: SparkSession, count: int = RANDOM_STRINGS) -> DataFrame:
    """``token``: random strings as generators of credentials write them, in hex and base 64."""
    digest = F.sha2(F.concat(F.lit("sample"), F.col("id").cast("string")), 256)
    return spark.range(count).select(
        F.when(F.col("id") % 3 == 0, digest)
        .otherwise(F.regexp_replace(F.base64(F.unhex(digest)), "=+$", "")).alias("token"))


def labelled_words(documents: DataFrame, labels: DataFrame,
                   most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``token``: words of at most ``most`` documents labelled as good, as ordinary identifiers.

    Words are joined in pairs by the ways identifiers are written, so that the model knows them.
    """
    good = labels.where("quality = 1").select("doc_id").distinct().orderBy("doc_id").limit(most)
    words = F.regexp_extract_all(F.col("text"), F.lit(r"[A-Za-z]+"), F.lit(0))
    pairs = F.transform(words, lambda w, i: F.concat(
        w, F.element_at(F.array(*[F.lit(x) for x in "_-/"]), i % 3 + 1), F.initcap(w), w))
    plain = F.col("text").isNotNull() & ~F.col("text").rlike(SHAPES["assign"][0])
    return (documents.where(plain).join(F.broadcast(good), "doc_id")
            .select(F.explode(pairs).alias("token")))


def train_log_ratios(random: DataFrame, ordinary: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character pair: random against ordinary transitions.

    Pairs are counted in Spark; at most two tables of len(ALPHABET)^2 counts reach the driver.
    """
    width = len(ALPHABET)
    samples = random.select("token", F.lit(0).alias("model")).unionByName(
        ordinary.select("token", F.lit(1).alias("model")))
    pairs = F.transform(F.sequence(F.lit(1), F.length("token") - 1),
                        lambda i: F.substring(F.col("token"), i, F.lit(2)))
    counted = (samples.where(F.length("token") > 1).select("model", F.explode(pairs).alias("pair"))
               .groupBy("model", "pair").count())
    counts = [[1.0] * width ** 2 for _ in range(2)]
    for row in counted.where(F.col("pair").rlike(r"^[A-Za-z0-9+/_=-]{2}$")).collect():
        first, second = (ALPHABET.index(c) for c in row["pair"])
        counts[row["model"]][first * width + second] += row["count"]

    def log_probability(model: int, pair: int) -> float:
        row = pair // width * width
        return math.log(counts[model][pair] / sum(counts[model][row:row + width]))
    return [round(log_probability(0, p) - log_probability(1, p), 4) for p in range(width ** 2)]


def log_ratio(token: Column, ratios: list[float]) -> Column:
    """How much likelier the random model makes ``token``, as a natural logarithm."""
    table = F.split(F.lit(" ".join(map(str, ratios))), " ").cast("array<double>")
    codes = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    return F.aggregate(F.sequence(F.lit(1), F.length(token) - 1), F.lit(0.0), lambda total, i: total + F.get(
        table, F.get(codes, i - 1) * len(ALPHABET) + F.get(codes, i)))


def find_secrets(documents: DataFrame, ratios: list[float], text: str = "text") -> DataFrame:
    """Add ``secrets``: an array of (start, rank, end, kind, match) in order of place.

    ``rank`` orders kinds that start together; offsets count code points, ends are exclusive.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    found = {kind: shape_spans(content, kind) for kind in SHAPES}
    found[RANDOM] = F.filter(match_spans(content, TOKEN),
                             lambda s: log_ratio(s["match"], ratios) >= MIN_LOG_RATIO)

    def ranked(rank: int, kind: str) -> Column:
        return F.transform(found[kind], lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"),
            F.lit(kind).alias("kind"), s["match"].alias("match")))

    parts = [ranked(rank, kind) for rank, kind in enumerate(found)]
    return documents.withColumn("secrets", F.array_sort(F.concat(*parts)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every credential of every document: counts by shape, and all places."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ratios = train_log_ratios(random_strings(spark), labelled_words(
        documents, read_table(spark, tables_dir, "labels")))
    secrets = F.col("secrets")
    by_shape = F.filter(secrets, lambda s: s["kind"] != RANDOM)

    def count(kind: str) -> Column:
        return F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(documents, ratios).select(
        "doc_id", *[count(kind) for kind in SHAPES], F.sha2(_listed(by_shape), 256).alias("base_sha256"),
        _listed(secrets).alias("spans"))
