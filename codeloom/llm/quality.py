"""Document quality by a sparse rule ensemble.

A forest of shallow trees over simple text statistics is taken apart into rules: every path
from a root is a conjunction of thresholds. A logistic regression with a lasso penalty then
weighs the rules and drops most of them. What remains is a short list of readable conditions,
compiled into one Spark column expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.llm.tables import read_table, stored

#: Labelled rows that a model is fitted on at most, chosen by a hash of their ids.
TRAINING_ROWS = 20_000
TREES, DEPTH, PENALTY = 30, 3, 0.002
#: A document is good from this score on.
GOOD_SCORE = 0.3

STATISTICS = [
    "log_bytes", "log_words", "bytes_per_word", "upper", "digits", "marks", "symbols", "line_ends", "distinct_words", "repeats", "distinct_lines", "words_per_line",
    "words_per_stop", "longest_word",
]

#: Byte classes whose shares count: A-Z, 0-9, common punctuation, other ASCII signs, line ends.
_CLASSES = [bytes(range(65, 91)), b"0123456789", b".,;:!?'\"-()", b"#$%&*+/<=>@[\\]^_`{|}~", b"\n"]


def text_statistics(text: str | None) -> list[float]:
    """The values of STATISTICS for one whole text; null counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    counts, size = np.bincount(np.frombuffer(data, np.uint8), minlength=256), max(1, len(data))
    shares = [float(counts[list(c)].sum()) / size for c in _CLASSES]
    words, lines = data.split(), [line for line in data.split(b"\n") if line]
    distinct, n = set(words), max(1, len(words))
    repeats = sum(map(eq, words, islice(words, 1, None)))
    stops = counts[list(b".!?")].sum() + 1
    return [
        float(np.log1p(len(data))), float(np.log1p(len(words))), len(data) / n, *shares, len(distinct) / n, repeats / n, len(set(lines)) / max(1, len(lines)),
        n / max(1, len(lines)), n / float(stops), float(max(map(len, distinct), default=0)),
    ]


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and STATISTICS of every row."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_statistics(text.as_py()) for text in batch.column("text")], np.float64).reshape(-1, len(STATISTICS))
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, rows.T.copy())], names=["doc_id", *STATISTICS])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, " + ", ".join(f"{s} double" for s in STATISTICS))


@dataclass(frozen=True)
class Rule:
    """Holds where every (statistic, is above, threshold) does."""

    conditions: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        return reduce(Column.__and__, (F.col(s) > t if above else F.col(s) <= t for s, above, t in self.conditions)).cast("double")


def tree_rules(description: str) -> list[Rule]:
    """The distinct root paths in the printed form of a tree ensemble."""
    found, path = {}, []
    for line in description.splitlines():
        if step := re.match(r"( +)(If|Else) \(feature (\d+) (<=|>) ([-\d.eE]+)\)", line):
            depth = len(step[1])
            path = [p for p in path if p[0] < depth] + [(depth, (STATISTICS[int(step[3])], step[4] == ">", float(step[5])))]
            found[Rule(tuple(sorted(condition for _, condition in path)))] = None
        elif line.strip().startswith("Tree"):
            path = []
    return list(found)


@dataclass(frozen=True)
class RuleModel:
    rules: tuple[tuple[Rule, float], ...]
    intercept: float

    def score(self) -> Column:
        """Probability of good quality, from 0 to 1."""
        total = reduce(Column.__add__, (rule.column() * weight for rule, weight in self.rules), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def fit_rules(labelled: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> RuleModel:
    """Fit on rows with STATISTICS, doc_id and a 0/1 label, at most `rows` of them; others are ignored.

    Without any label every document scores 1; with labels of one kind, that kind.
    """
    known = labelled.filter(F.col(label).isin(0, 1)).orderBy(F.xxhash64("doc_id")).limit(rows)
    known = stored(known.select(*STATISTICS, F.col(label).cast("double").alias("_label")), "training")
    kinds = [r[0] for r in known.select("_label").distinct().collect()]
    if len(kinds) < 2:
        return RuleModel((), -20.0 if kinds == [0.0] else 20.0)
    forest = RandomForestClassifier(labelCol="_label", featuresCol="_x", numTrees=TREES, maxDepth=DEPTH, seed=7)
    trees = forest.fit(VectorAssembler(inputCols=STATISTICS, outputCol="_x").transform(known))
    rules = tree_rules(trees.toDebugString)
    if not rules:
        share = known.agg(F.avg("_label")).first()[0]
        return RuleModel((), float(np.log(share / (1 - share))))
    held = known.select("_label", F.array(*[rule.column() for rule in rules]).alias("_rules"))
    held = stored(held, "rules").select("_label", array_to_vector("_rules").alias("_x"))
    lasso = LogisticRegression(labelCol="_label", featuresCol="_x", elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=100)
    fitted = lasso.fit(held)
    kept = tuple((rule, float(weight)) for rule, weight in zip(rules, fitted.coefficients) if weight)
    return RuleModel(kept, float(fitted.intercept))


def held_out(doc_id: Column) -> Column:
    """Every fifth document by the checksum of its id, which no model is fitted on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from GOOD_SCORE on) for every row of `docs`.

    Scores depend on the text alone. Null texts count as empty; repeated rows are scored each;
    a null id counts as not held out. Labels with null or other values than 0 and 1 are ignored.
    """
    measured = stored(with_statistics(docs).withColumn("held_out", F.coalesce(held_out(F.col("doc_id")), F.lit(False))), "statistics")
    model = fit_rules(measured.filter("NOT held_out").join(labels.select("doc_id", "quality"), "doc_id"))
    scored = measured.select("doc_id", "held_out", model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    return quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
