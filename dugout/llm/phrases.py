"""Phrases whose words occur together more often than apart, from exact counts over a whole corpus.

Counts of word sequences are kept in weighted acyclic automata. A state stands for the words
read so far, an arc adds a word, and its weight is how often the whole sequence occurs. Each
shard of texts builds its own automaton from its sorted sequences, a length at a time, and sends
off the parts that begin with a range of words. Automata of one range are united by adding the
weights of equal paths. Paths that reach the minimum count are the candidates.

How often a phrase's first words occur can be read on its own path. Its last words are a path
of their own, one word shorter, so composing each length with the one before finds them.

Words that are rarer than the minimum can't be in any candidate, so they are counted first and
left out of the automata. Very frequent first words are split over several ranges by the word
that follows, and large ranges are united in steps.

Defined results: null and empty texts have no words; texts without a language share one (``und``);
repeated rows each count; phrases don't cross punctuation or line ends. Only ``text`` and ``lang`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.llm.words import row_slices
from dugout.session import materialize, ship_package

SHARD_BYTES = 16 << 20
ROW_NUMBERS = 1 << 16
ROW_GROUP_BYTES = 8 << 20
RANGE_WORDS = 2_000_000
ARCS_AT_ONCE = 4_000_000
BLANK, BREAK = 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = BLANK
KINDS[list(b".,;:!?\n\v\f\r")] = BREAK

Level = tuple[np.ndarray, np.ndarray, np.ndarray]  # of each arc: the state it leaves, its word, its weight


def piece_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lower-cased words of all texts end to end, and whether each begins a piece (a text, or behind punctuation)."""
    texts = pc.ascii_lower(pc.fill_null(texts, ""))
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or bounds[0] == bounds[-1]:
        return pa.array([], pa.string()), np.zeros(0, bool)
    raw = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    kinds = KINDS[raw]
    inside = kinds == 0
    breaks = kinds == BREAK
    new_text = np.zeros(len(raw) + 1, bool)
    new_text[bounds - bounds[0]] = True
    starts = inside & (np.append(True, ~inside[:-1]) | new_text[:-1])
    ends = inside & (np.append(~inside[1:], True) | new_text[1:])
    at = np.flatnonzero(starts)
    offsets = np.append(0, np.cumsum(np.flatnonzero(ends) - at + 1)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(raw[inside]))
    piece = np.searchsorted(np.flatnonzero(breaks | new_text[:-1]), at, side="right")
    return words, np.diff(piece, prepend=-1) != 0


SHARD = "shard long, lang string, said long, start int, words array<string>, counts array<int>, codes array<int>"


def shards(docs: DataFrame) -> DataFrame:
    """Texts of one language as blocks of about 16 MB: distinct words, their counts, and the text as word numbers, -1 before each piece.

    A block has many rows, since readers and writers hold hundreds of rows in memory. Each has some of the words, the
    first one's number in ``start``, and some whole pieces of the text; the order of rows doesn't matter.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 33
        for batch in batches:
            for start, stop in row_slices(batch["text"], SHARD_BYTES):
                part = batch.slice(start, stop - start)
                for lang in part["lang"].unique():
                    words, first = piece_words(part["text"].filter(pc.equal(part["lang"], lang)))
                    coded = words.dictionary_encode()
                    codes = coded.indices.to_numpy(zero_copy_only=False)
                    counts = np.bincount(codes, minlength=len(coded.dictionary))
                    text = np.insert(codes, np.flatnonzero(first), -1)
                    pieces = np.append(np.flatnonzero(text < 0), len(text))
                    of_text = np.unique(pieces[np.searchsorted(pieces, np.append(np.arange(0, len(text), ROW_NUMBERS), len(text)))])
                    of_words = np.unique(np.append(np.arange(0, len(counts), ROW_NUMBERS), len(counts)))
                    rows = max(len(of_text), len(of_words), 2) - 1
                    of_text, of_words = (np.pad(x, (0, rows + 1 - len(x)), "edge").astype(np.int32) for x in (of_text, of_words))
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(pa.scalar(shard, pa.int64()), rows), pa.repeat(lang, rows), pa.array([len(codes)] + [0] * (rows - 1)), pa.array(of_words[:-1])] + [
                            pa.ListArray.from_arrays(pa.array(ends), pa.array(x, kind)) for ends, x, kind in (
                                (of_words, coded.dictionary, pa.string()), (of_words, counts, pa.int32()), (of_text, text, pa.int32()))],
                        names=["shard", "lang", "said", "start", "words", "counts", "codes"])
                    shard += 1

    return docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang")).mapInArrow(pack, SHARD)


def numbered_vocabulary(texts: DataFrame, least: int) -> DataFrame:
    """Words said at least ``least`` times: lang, word, id, n, and the ranges of their phrases (``first``, ``span``).

    Ids are consecutive. Ranges follow them and cover about two million words each; a word said more often has several.
    """
    said = texts.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w")).groupBy("lang", F.col("w.words").alias("word")) \
        .agg(F.sum("w.counts").alias("n")).where(F.col("n") >= least)
    placed = materialize(said.select("*", F.monotonically_increasing_id().alias("place")), "phrase-words")
    part = F.shiftright("place", 33)
    sums = placed.groupBy(part.alias("part")).agg(F.count("*").alias("rows"), F.sum("n").alias("words")).orderBy("part").collect()  # a row per partition
    rows, words, before = 0, 0, []
    for s in sums:
        before.append((s["part"], rows, words))
        rows, words = rows + s["rows"], words + s["words"]
    offsets = placed.sparkSession.createDataFrame(before, "part long, rows long, words long")
    so_far = F.sum("n").over(Window.partitionBy("part").orderBy("place")) - F.col("n") + F.col("words")
    return placed.withColumn("part", part).join(F.broadcast(offsets), "part").select(
        "lang", "word", "n", (F.col("rows") + F.row_number().over(Window.partitionBy("part").orderBy("place")) - 1).cast("int").alias("id"),
        F.floor(so_far / RANGE_WORDS).cast("int").alias("first"), F.ceil(F.col("n") / RANGE_WORDS).cast("int").alias("span"))


def count_automaton(codes: np.ndarray, n_words: int, longest: int) -> list[Level]:
    """Levels for sequences of two words and more; a level's arcs are the next one's states, the words those of the first."""
    state, levels = codes.astype(np.int64), []
    for length in range(2, longest + 1):
        last = codes[length - 1:]
        whole = (state[:len(last)] >= 0) & (last >= 0)
        arcs, place, counts = np.unique(state[:len(last)][whole] * n_words + last[whole], return_inverse=True, return_counts=True)
        levels.append((arcs // max(n_words, 1), arcs % max(n_words, 1), counts))
        state = np.full(len(last), -1)
        state[whole] = place
    return levels


def packed(values: np.ndarray) -> bytes:
    """Whole numbers in the narrowest type that holds them, behind its code."""
    kind = np.min_scalar_type(int(values.max(initial=0)))
    return kind.char.encode() + values.astype(kind).tobytes()


def unpacked(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, raw[:1].decode(), offset=1).astype(np.int64)


def ranges_of(levels: list[Level], ids: np.ndarray, n: np.ndarray, first: np.ndarray, span: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    """Parts of an automaton by range of first words: their ids and counts, then of each level the arcs a state has, words and weights."""
    if not levels or not len(levels[0][0]):
        return
    parent, word, _ = levels[0]
    of_range = first[parent] + ids[word] % span[parent]
    columns, cuts, old = [], [], None
    wanted = np.unique(of_range)
    for parent, word, weight in levels:
        of_range = of_range if old is None else of_range[parent]
        if old is not None:
            moved = np.empty(len(old), np.int64)
            moved[old] = np.arange(len(old))
            parent = moved[parent]
        order = np.argsort(of_range if old is None else parent, kind="stable")
        columns.append((parent[order], ids[word][order], weight[order]))
        cuts.append(np.searchsorted(of_range[order], np.append(wanted, wanted[-1] + 1)))
        old = order
    for i, r in enumerate(wanted.tolist()):
        start, stop = cuts[0][i:i + 2]
        states, degree = np.unique(columns[0][0][start:stop], return_counts=True)
        out = [packed(ids[states]), packed(n[states])]
        for level, (parent, word, weight) in enumerate(columns):
            a, b = cuts[level][i:i + 2]
            if level:
                begin, end = cuts[level - 1][i:i + 2]
                degree = np.bincount(parent[a:b] - begin, minlength=end - begin)
            out += [packed(degree), packed(word[a:b]), packed(weight[a:b])]
        yield r, out


def unite(automata: list[list[np.ndarray]]) -> list[np.ndarray]:
    """One automaton with the paths of all, adding the weights of equal ones (arrays as ``ranges_of`` packs them)."""
    if len(automata) == 1:
        return automata[0]
    columns = [np.concatenate(x) for x in zip(*automata)]
    words, index, state = np.unique(columns[0], return_index=True, return_inverse=True)
    out, n_states = [words, columns[1][index]], len(words)
    for i in range(2, len(columns), 3):
        degree, word, weight = columns[i:i + 3]
        parent = np.repeat(state, degree)
        size = int(word.max(initial=0)) + 1
        arcs, state = np.unique(parent * size + word, return_inverse=True)
        total = np.bincount(state, weight, len(arcs)).astype(np.int64)
        out += [np.bincount(arcs // size, minlength=n_states), arcs % size, total]
        n_states = len(arcs)
    return out


def frequent_paths(automaton: list[np.ndarray], least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length the sequences of at least ``least`` (rows of word ids), and how often each of their beginnings occurs."""
    paths, weights = automaton[0][:, None], automaton[1][:, None]
    for i in range(2, len(automaton), 3):
        degree, word, weight = automaton[i:i + 3]
        parent = np.repeat(np.arange(len(degree)), degree)
        kept = np.flatnonzero((weight >= least) & (weights[parent, -1] >= least))
        paths, weights = np.c_[paths[parent[kept]], word[kept]], np.c_[weights[parent[kept]], weight[kept]]
        yield paths, weights
        if i + 3 < len(automaton):  # arcs of dropped states go too
            child = automaton[i + 3]
            keep = np.zeros(len(child), bool)
            keep[kept] = True
            inside = np.repeat(keep, child)
            automaton[i + 3:i + 6] = [child[kept], automaton[i + 4][inside], automaton[i + 5][inside]]


def phrase_counts(spark: SparkSession, texts: DataFrame, vocabulary: DataFrame, longest: int, least: int) -> DataFrame:
    """Word sequences said at least ``least`` times: lang, ids, and ``begins``, the counts of their first one, two ... words and of all."""
    numbers = texts.select(F.col("shard").alias("of_shard"), "lang", "start", F.posexplode("words").alias("at", "word")) \
        .join(vocabulary, ["lang", "word"]).select("of_shard", (F.col("start") + F.col("at")).alias("code"), "id", "n", "first", "span")

    def build(shard: pa.Table, known: pa.Table) -> pa.Table:
        if not shard.num_rows or not known.num_rows:
            return pa.table({"lang": pa.array([], pa.string()), "range": pa.array([], pa.int32()), "arcs": pa.array([], pa.list_(pa.binary()))})
        code, ids, n, first, span = (known[c].to_numpy() for c in ("code", "id", "n", "first", "span"))
        order = np.argsort(ids)
        codes = shard["codes"].combine_chunks().flatten().to_numpy()
        place = np.full(max(codes.max(), code.max()) + 2, -1)  # the last one stands for -1
        place[code[order]] = np.arange(len(order))
        levels = count_automaton(place[codes], len(order), longest)
        rows = list(ranges_of(levels, *(x[order].astype(np.int64) for x in (ids, n, first, span))))
        return pa.table({"lang": pa.array([shard["lang"][0].as_py()] * len(rows), pa.string()), "range": pa.array([r for r, _ in rows], pa.int32()),
                         "arcs": pa.array([a for _, a in rows], pa.list_(pa.binary()))})

    def add_up(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, arcs = [], 0
        for batch in batches:
            for raw in batch["arcs"]:
                held.append([unpacked(x) for x in raw.as_py()])
                arcs += sum(map(len, held[-1]))
                if arcs > ARCS_AT_ONCE and len(held) > 1:
                    held = [unite(held)]
                    arcs = 0
        for paths, weights in frequent_paths(unite(held), least):
            ends = pa.array(np.arange(len(paths) + 1) * paths.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(key[0], len(paths)), pa.ListArray.from_arrays(ends, pa.array(paths.ravel(), pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(weights.ravel(), pa.int64()))], names=["lang", "ids", "begins"])

    automata = texts.select("shard", "lang", "codes").groupBy("shard").cogroup(numbers.groupBy("of_shard")) \
        .applyInArrow(build, "lang string, range int, arcs array<binary>")
    return automata.groupBy("lang", "range").applyInArrow(add_up, "lang string, ids array<int>, begins array<long>")


LOWEST_CUT = """array_min(transform(sequence(1, size(ids) - 1), k -> struct(
    (1000000BD * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0)))
        div (cast(begins[k - 1] as decimal(18, 0)) * cast(ends[k - 1] as decimal(18, 0))) as score,
    k, begins[k - 1] as l, ends[k - 1] as r)))"""


def phrases(spark: SparkSession, docs: DataFrame, longest: int = 3, least: int = 10, contained_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language, of two to ``longest`` words and at least ``least`` uses (a).

    Returns lang, rank, phrase, a, the counts l and r of the phrase's parts at its weakest cut,
    the language's words n, and score: a * a / (l * r) in millionths, rounded down. A phrase goes if
    a longer one that holds it has at least ``contained_percent`` of its uses.
    """
    ship_package(spark)
    texts = materialize(shards(docs), "phrase-shards", **{"parquet.block.size": ROW_GROUP_BYTES})
    vocabulary = materialize(numbered_vocabulary(texts, least), "phrase-vocabulary")
    counted = materialize(phrase_counts(spark, texts, vocabulary, longest, least), "phrase-counts")
    shorter = vocabulary.select(F.array("id").alias("last"), F.array("n").alias("ends"))
    found = None
    for length in range(2, longest + 1):
        level = counted.where(F.size("ids") == length).withColumn("last", F.slice("ids", 2, length - 1)).join(shorter, "last").drop("last")
        shorter = level.select(F.col("ids").alias("last"), F.concat(F.array(F.element_at("begins", -1)), "ends").alias("ends"))
        found = level if found is None else found.unionByName(level)
    within = counted.where(F.size("ids") > 2).select(F.element_at("begins", -1).alias("longer"), F.explode(F.expr(
        "flatten(transform(sequence(2, size(ids) - 1), s -> transform(sequence(1, size(ids) - s + 1), i -> slice(ids, i, s))))")).alias("ids")) \
        .groupBy("ids").agg(F.max("longer").alias("longer"))
    scored = found.withColumn("a", F.element_at("begins", -1)).join(within, "ids", "left") \
        .where(F.coalesce(100 * F.col("longer") < contained_percent * F.col("a"), F.lit(True))) \
        .select("lang", "ids", "a", F.expr(LOWEST_CUT).alias("cut")).select("lang", "ids", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a")]
    best = scored.withColumn("deal", F.pmod(F.hash("ids"), F.lit(64)))
    for keys in (["lang", "deal"], ["lang"]):  # ties stay until the words are known
        best = best.withColumn("rank", F.rank().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    best = materialize(best.drop("deal", "rank"), "phrase-candidates")
    spelled = best.select("ids", F.posexplode("ids").alias("at", "id")).join(vocabulary.select("id", "word"), "id").groupBy("ids") \
        .agg(F.concat_ws(" ", F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"])).alias("phrase"))
    totals = texts.groupBy("lang").agg(F.sum("said").alias("n"))
    ranked = best.join(spelled, "ids").withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 closest phrases of two or three words in each language of the documents."""
    return phrases(spark, spark.read.parquet(f"{tables}/documents.parquet"))
