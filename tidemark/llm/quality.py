"""Quality rules: fixed measures of a text, and its distance from what its language looks like.

Reference histograms of character classes and common words are built per language from
documents labelled as good.  A text passes when its histograms lie near those of one language,
measured by the Jensen-Shannon distance (0 equal, 1 disjoint).  Short texts have ragged
histograms, so each distance only counts from a minimum length on.

Measuring runs in a vectorized function over batches of texts, since the measures follow single
characters and words.  Defined cases: null text has no words and fails; without labelled
documents there is no reference and only the fixed measures decide; repeated rows are judged
alike; other columns are kept.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import WORD
from tidemark.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Jensen-Shannon distances above which a text does not look like its language: of the character
# classes alone, and of classes and common words added up.  Each counts from a least length on.
MAX_CHARACTER_DISTANCE, MIN_CHARACTERS = 0.3, 200
MAX_JOINT_DISTANCE, MIN_COMMON_WORDS = 0.55, 100
# Words in a language's reference, and the bound on labelled documents that references are fitted to.
COMMON_WORDS = 40
REFERENCE_DOCUMENTS = 2000

SYMBOLS = "#*$%&|<>"
CLASSES = ["other", "space", "continuation", "lower", "upper", "digit", "stop", "symbol", "wide"]
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, character_distance double, word_distance double, kept boolean")

References = list[tuple[np.ndarray, list[bytes], np.ndarray]]


def _byte_classes() -> np.ndarray:
    """Class of each byte of UTF-8 text; continuation bytes belong to the character before."""
    table = np.zeros(256, np.uint8)
    table[0x80:0xC0] = CLASSES.index("continuation")
    table[0xC0:] = CLASSES.index("wide")
    for name, members in (("space", " \t\n\v\f\r"), ("lower", "abcdefghijklmnopqrstuvwxyz"),
                          ("upper", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), ("digit", "0123456789"),
                          ("stop", ".,;:!?'\"()-"), ("symbol", SYMBOLS)):
        table[list(members.encode())] = CLASSES.index(name)
    return table


BYTE_CLASSES = _byte_classes()


def class_counts(text: bytes) -> np.ndarray:
    return np.bincount(BYTE_CLASSES[np.frombuffer(text, np.uint8)], minlength=len(CLASSES))


def distance(left: np.ndarray, right: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms, to base 2."""
    p, q = left / max(left.sum(), 1), right / max(right.sum(), 1)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return float(np.sqrt(max(parts.sum() / 2, 0)))


def repeated_words(words: list[bytes]) -> int:
    """Words covered by 3-word windows that occur twice or more."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    _, pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)
    _, window, count = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    starts = np.flatnonzero(count[window] > 1)
    covered = np.zeros(len(words), bool)
    for step in range(3):
        covered[starts + step] = True
    return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    """Lines holding a word that are equal to an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _measure(text: bytes, references: References) -> tuple:
    words, classes = text.split(), class_counts(text)
    counts = dict(zip(CLASSES, classes.tolist(), strict=True))
    characters = len(text) - counts["continuation"]
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * len(words)
    by_word = Counter(words)
    near = (0.0, 0.0)
    if references:
        def distances(reference: tuple) -> tuple[float, float]:
            shape, common, share = reference
            found = [by_word[word] for word in common]
            return distance(classes, shape), distance(np.array([*found, len(words) - sum(found)]), share)
        near = min(map(distances, references), key=sum)
    strange = (characters >= MIN_CHARACTERS and near[0] > MAX_CHARACTER_DISTANCE
               or len(words) >= MIN_COMMON_WORDS and sum(near) > MAX_JOINT_DISTANCE)
    return (len(words), characters - counts["space"], counts["symbol"], repeated_lines(text), repeats,
            failed, *near, not failed and not strange)


def quality(references: References) -> Callable[[Column], Column]:
    """A column function: text to a struct of all measures and the verdict ``kept``."""
    names = [field.split()[0] for field in MEASURES.split(", ")]

    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_measure((text or "").encode(), references) for text in texts], columns=names)
    return F.pandas_udf(measure, MEASURES)


def fit_references(documents: DataFrame, labels: DataFrame, most: int = REFERENCE_DOCUMENTS) -> References:
    """Histograms of each language over at most ``most`` documents labelled as good.

    Only the counts reach the driver: a few classes and ``COMMON_WORDS`` words per language.
    """
    good = labels.where("quality = 1 and toxic = 0").select("doc_id").distinct().orderBy("doc_id").limit(most)
    sample = documents.where("text is not null").join(F.broadcast(good), "doc_id").select("lang", "text")
    counted = F.pandas_udf(lambda texts: texts.map(lambda text: class_counts(text.encode())), "array<long>")
    classes = (sample.select("lang", F.posexplode(counted("text")).alias("class", "n"))
               .groupBy("lang", "class").agg(F.sum("n").alias("n")))
    words = (sample.select("lang", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
             .groupBy("lang", "word").agg(F.count("*").alias("n")))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    common = (words.withColumn("total", F.sum("n").over(Window.partitionBy("lang")))
              .withColumn("place", F.row_number().over(by_count)).where(F.col("place") <= COMMON_WORDS))
    shapes: dict = {}
    for row in classes.collect():
        shapes.setdefault(row["lang"], np.zeros(len(CLASSES)))[row["class"]] = row["n"]
    shares: dict = {}
    for row in common.orderBy("lang", "place").collect():
        shares.setdefault(row["lang"], []).append(row)
    return [(shapes[lang], [row["word"].encode() for row in rows],
             np.array([*(row["n"] for row in rows), rows[0]["total"] - sum(row["n"] for row in rows)], float))
            for lang, rows in shares.items()]


def keep_good_documents(documents: DataFrame, references: References) -> DataFrame:
    """The documents that pass, columns unchanged."""
    return documents.where(quality(references)("text")["kept"])


def judge_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All measures of every document and whether it is kept."""
    documents = read_table(spark, tables_dir, "documents")
    references = fit_references(documents, read_table(spark, tables_dir, "labels"))
    return documents.select("doc_id", quality(references)("text").alias("q")).select("doc_id", "q.*")
