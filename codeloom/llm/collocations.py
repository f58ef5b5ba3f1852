"""Word phrases that occur together more often than their parts would suggest.

Texts are cut into shards, each indexed by an FM-index over word numbers. A phrase is only as
frequent as its parts, so the shards list first their words, then pairs of words frequent in the
whole corpus, then longer phrases made of frequent pairs. Each time Spark adds the counts up over
all shards before the next step.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.llm.fm_index import FMIndex, Phrases
from codeloom.llm.tables import read_table, stored
from codeloom.operators.ordering import number_within_groups, top_k_per_group

MIN_COUNT, TOP = 30, 2_000
LONGEST = 4
#: A phrase is left out if a longer one has this share (in percent) of its occurrences.
PART_OF_LONGER = 80
#: Bytes of text of one task that are indexed at once, a shard for each language.
SHARD_BYTES = 16_000_000
#: Words of text for each bucket in which pairs are added up; it holds fewer pairs than that.
BUCKET_WORDS = 1_000_000

_WORD_COLUMNS = ["w1", "w2", "w3", "w4"]
# ASCII letters in lower case, tabs as spaces, and marks that end a phrase as line ends.
_CUT = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")


def _shards(docs: DataFrame) -> DataFrame:
    """shard, lang, its distinct words with their counts, and `places`: the number of the word at
    each place from 1 on, 0 where a phrase ends."""

    def number(texts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        data = b"\n".join(["".encode(), *texts, b""]).translate(_CUT).replace(b"\n", b" \n ")
        words = pc.split_pattern(pa.array([data], pa.large_binary()), b" ").flatten().dictionary_encode()
        names, places = words.dictionary.to_pylist(), words.indices.to_numpy()
        real = np.array([name not in (b"", b"\n") for name in names])
        numbers = np.where(real, np.cumsum(real), 0).astype("<i4")
        if b"" in names:
            places = places[places != names.index(b"")]
        places = numbers[places]
        return [name for name, word in zip(names, real) if word], np.bincount(places, minlength=int(real.sum()) + 1)[1:], places

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, made, part = defaultdict(list), 0, 0, 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal made, size
            for lang, texts in held.items():
                words, counts, places = number(texts)
                made += 1
                yield pa.record_batch({
                    "shard": pa.array([(part << 32) + made], pa.int64()), "lang": pa.array([lang], pa.string()), "words": pa.array([words], pa.list_(pa.binary())),
                    "counts": pa.array([counts], pa.list_(pa.int64())), "places": pa.array([places.tobytes()], pa.binary()),
                })
            held.clear()
            size = 0

        for batch in batches:
            for lang, text, part in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), batch.column("part").to_pylist()):
                held[lang].append(text)
                size += len(text)
                if size >= SHARD_BYTES:
                    yield from flush()
        yield from flush()

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"), F.spark_partition_id().alias("part"))
    return texts.mapInArrow(cut, "shard bigint, lang string, words array<binary>, counts array<bigint>, places binary")


def _coded(places: pa.Table, words: pa.Table) -> pa.Table:
    """A shard reduced to its frequent words: their ids in ascending order, and for each place the
    number of its word among them, 0 wherever a phrase of frequent words ends."""
    if not places.num_rows or not words.num_rows:
        return pa.table({"shard": pa.array([], pa.int64()), "text": pa.array([], pa.binary()), "ids": pa.array([], pa.binary())})
    at, ids = words.column("at").to_numpy(), words.column("id").to_numpy()
    if int(ids.max()) >> 32:
        raise ValueError("more than 4 billion frequent words")
    order = np.argsort(ids)
    text = np.frombuffer(places.column("places")[0].as_py(), "<i4")
    ranks = np.zeros(max(int(text.max(initial=0)), int(at.max())) + 1, "<i4")
    ranks[at[order]] = np.arange(1, len(ids) + 1)
    text = ranks[text]
    text = text[(text > 0) | (np.roll(text, 1) > 0)]  # of several ends in a row one is enough
    return pa.table({"shard": places.column("shard")[:1], "text": [np.concatenate([[0], text, [0]]).astype("<i4").tobytes()], "ids": [ids[order].astype("<u8").tobytes()]})


def _pairs(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each shard's pairs of neighbours with their counts, dealt into buckets. A pair is the ids of
    its words in the upper and lower half of 64 bits."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, text, ids in zip(*(batch.column(name).to_pylist() for name in ("shard", "text", "ids"))):
                index, ids = FMIndex(np.frombuffer(text, "<i4"), 2), np.frombuffer(ids, "<u8")
                last, first, found = index.extend(index.single_words(), left=True)
                pairs = ids[first - 1] << np.uint64(32) | ids[last]
                # The upper bits of the product depend on all bits of the pair.
                bucket = ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.int64) % buckets
                order = np.argsort(bucket, kind="stable")
                names, starts = np.unique(bucket[order], return_index=True)
                parts = [order[a:b] for a, b in zip(starts, [*starts[1:], len(order)])]
                yield pa.record_batch({
                    "bucket": pa.array(names), "shard": pa.array([shard] * len(names), pa.int64()), "pairs": pa.array([pairs[part].tobytes() for part in parts], pa.binary()),
                    "counts": pa.array([found.count[part].astype("<i4").tobytes() for part in parts], pa.binary())})

    return listed


def _frequent_pairs(least: int) -> Callable[[pa.Table], pa.Table]:
    """Adds up the pairs of one bucket over all shards. Gives the frequent ones with their counts, in
    a row without a shard, and to each shard those of them that it has."""

    def added(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(value, "<u8") for value in table.column("pairs").to_pylist()]
        pairs, counts = np.concatenate(lists), np.concatenate([np.frombuffer(value, "<i4") for value in table.column("counts").to_pylist()])
        order = np.argsort(pairs, kind="stable")
        starts = np.flatnonzero(np.diff(pairs[order], prepend=~pairs[order[:1]]))
        totals = np.add.reduceat(counts[order].astype(np.int64), starts)
        frequent = totals >= least
        kept = np.zeros(len(pairs), bool)
        kept[order] = np.repeat(frequent, np.diff(starts, append=len(pairs)))
        ends = np.cumsum([len(pairs) for pairs in lists]).tolist()
        own = [pairs[a:b][kept[a:b]].tobytes() for a, b in zip([0, *ends], ends)]
        return pa.table({
            "shard": pa.array([None, *table.column("shard").to_pylist()], pa.int64()), "pairs": pa.array([pairs[order[starts]][frequent].tobytes(), *own], pa.binary()),
            "totals": pa.array([totals[frequent], *[None] * len(own)], pa.list_(pa.int64()))})

    return added


def _pair_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs, none = np.frombuffer(b"".join(batch.column("pairs").to_pylist()), "<u8"), np.zeros(len(batch.column("totals").flatten()), np.int64)
        words = [(pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64), none, none]
        yield pa.record_batch([*map(pa.array, words), batch.column("totals").flatten()], names=[*_WORD_COLUMNS, "n"])


def _longer(coded: pa.Table, known: pa.Table) -> pa.Table:
    """Phrases of three and four words of which all neighbours are frequent pairs."""
    frequent = np.frombuffer(b"".join(known.column("pairs").to_pylist()), "<u8")
    if not coded.num_rows or not len(frequent):
        return pa.table({name: pa.array([], pa.int64()) for name in [*_WORD_COLUMNS, "n"]})
    index, ids = FMIndex(np.frombuffer(coded.column("text")[0].as_py(), "<i4"), LONGEST), np.frombuffer(coded.column("ids")[0].as_py(), "<u8")
    rank = lambda words: np.searchsorted(ids, words) + 1
    frequent = np.sort(rank(frequent >> np.uint64(32)) * index.words + rank(frequent & np.uint64(0xFFFFFFFF)))

    def kept(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        key = first * index.words + second
        return frequent[np.minimum(np.searchsorted(frequent, key), len(frequent) - 1)] == key

    def extended(phrase: list[np.ndarray], found: Phrases, left: bool) -> tuple[list[np.ndarray], Phrases]:
        of, word, longer = index.extend(found, left)
        phrase = [part[of] for part in phrase]
        real = kept(word, phrase[0]) if left else kept(phrase[-1], word)
        phrase = [word, *phrase] if left else [*phrase, word]
        return [part[real] for part in phrase], Phrases(*(x[real] for x in longer))

    two = extended([np.arange(1, index.words)], index.single_words(), left=True)
    three = extended(*two, left=True)
    four = extended(*three, left=False)
    ids = np.concatenate([[0], ids.astype(np.int64)])
    columns = [np.concatenate([ids[a], ids[b]]) for a, b in zip([*three[0], np.zeros(len(three[1].count), np.int64)], four[0])]
    return pa.table(dict(zip([*_WORD_COLUMNS, "n"], [*columns, np.concatenate([three[1].count, four[1].count])])))


def phrase_counts(docs: DataFrame, least: int = MIN_COUNT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Languages with their number of words (lang, n), frequent words (id, lang, word, n), and all
    phrases of up to four words with at least `least` occurrences: w1 to w4 (ids, 0 for none) and n."""
    shards = stored(_shards(docs), "shards")
    sizes = stored(shards.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("n")), "languages")
    listed = shards.select("shard", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "w")).select(
        "shard", "lang", (F.col("at") + 1).cast("bigint").alias("at"), F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    frequent = listed.groupBy("lang", "word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    words = stored(number_within_groups(frequent.withColumn("_all", F.lit(0)), "_all", F.struct("lang", "word"), "id").drop("_all"), "words")

    in_shard = listed.drop("n").join(words, ["lang", "word"]).select(F.col("shard").alias("of"), "at", "id")
    coded = stored(shards.select("shard", "places").groupBy("shard").cogroup(in_shard.groupBy("of")).applyInArrow(_coded, "shard bigint, text binary, ids binary"), "coded")
    buckets = 1 + (sizes.agg(F.sum("n")).first()[0] or 0) // BUCKET_WORDS
    pairs = coded.mapInArrow(_pairs(buckets), "bucket bigint, shard bigint, pairs binary, counts binary")
    added = stored(pairs.groupBy("bucket").applyInArrow(_frequent_pairs(least), "shard bigint, pairs binary, totals array<bigint>"), "pairs")
    rows = "w1 bigint, w2 bigint, w3 bigint, w4 bigint, n bigint"
    two = added.filter("shard IS NULL").select("pairs", "totals").mapInArrow(_pair_rows, rows)
    own = added.filter("shard IS NOT NULL").select("shard", "pairs").groupBy("shard")
    longer = coded.groupBy("shard").cogroup(own).applyInArrow(_longer, rows).groupBy(*_WORD_COLUMNS).agg(F.sum("n").alias("n")).filter(F.col("n") >= least)

    none = F.lit(0).cast("bigint")
    one = words.select(F.col("id").alias("w1"), none.alias("w2"), none.alias("w3"), none.alias("w4"), "n")
    return sizes, words, stored(one.unionByName(two).unionByName(longer), "phrases")


def collocations(docs: DataFrame, least: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The `top` phrases of two to four words in each language (a null lang counts as `und`).

    Texts count in lower case (ASCII letters); `.,;:!?` and line ends end a phrase, spaces and tabs
    a word. With a, l and r the occurrences of a phrase and of its two parts, it scores
    2,000,000 a / (l + r), rounded down, at the cut where that is least. Phrases mostly found inside
    a longer one are left out. Columns: lang, rank, phrase, a, l, r, n (words of the language) and
    score. Repeated rows count each; null and empty texts hold no words; other columns are ignored.
    """
    sizes, words, phrases = phrase_counts(docs, least)

    def part(start: int, stop: int) -> Column:
        """The words from `start` to `stop` as a phrase of their own."""
        return F.struct(*[(F.col(_WORD_COLUMNS[start + k]) if start + k < stop else F.lit(0).cast("bigint")).alias(name) for k, name in enumerate(_WORD_COLUMNS)])

    long = F.size(F.filter(F.array(*_WORD_COLUMNS), lambda w: w > 0)).alias("long")
    found = phrases.filter("w2 > 0").select(F.struct(*_WORD_COLUMNS).alias("p"), *_WORD_COLUMNS, F.col("n").alias("a"), long)
    counts = phrases.select(F.struct(*_WORD_COLUMNS).alias("part"), "n")

    # Both parts of each cut with their counts.
    cuts = F.array(*[
        F.when(F.col("long") == size, F.struct(F.lit(k).alias("k"), F.lit(side).alias("side"), (part(k, size) if side else part(0, k)).alias("part")))
        for size in range(2, LONGEST + 1) for k in range(1, size) for side in (0, 1)])
    parts = found.select("p", "a", F.explode(F.array_compact(cuts)).alias("c")).select("p", "a", "c.k", "c.side", "c.part")
    sides = parts.join(counts, "part").groupBy("p", "a", "k").agg(F.max(F.when(F.col("side") == 0, F.col("n"))).alias("l"), F.max(F.when(F.col("side") == 1, F.col("n"))).alias("r"))
    score = F.expr("cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) + cast(r as decimal(19, 0)))")
    scored = sides.withColumn("score", score).groupBy("p", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("s"))

    # A phrase within a longer one is also within one that is a single word longer, and as frequent.
    within = found.filter("long > 2").select("a", F.explode(F.array(*[
        F.when(F.col("long") == 3, part(start, start + 2)).otherwise(part(start, start + 3)) for start in (0, 1)])).alias("p"))
    longest = within.groupBy("p").agg(F.max("a").alias("longer"))
    own = scored.join(longest, "p", "left").filter(f"longer IS NULL OR cast(100 as decimal(3, 0)) * longer < cast({PART_OF_LONGER} as decimal(3, 0)) * a")

    named = own.select("p.*", "a", "s.*")
    for column in _WORD_COLUMNS:
        named = named.join(words.select(F.col("id").alias(column), F.col("word").cast("string").alias(f"{column}_name"), *(["lang"] if column == "w1" else [])), column, "left")
    named = named.select("lang", F.concat_ws(" ", *[f"{c}_name" for c in _WORD_COLUMNS]).alias("phrase"), "a", "l", "r", "score")
    ranked = top_k_per_group(named, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language in all documents whose words belong together."""
    return collocations(read_table(spark, tables_dir, "documents"))
