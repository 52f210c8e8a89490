"""Scoring texts by a hierarchical Pitman-Yor language model.

Every preceding word is a context with its own restaurant, where the customers of a word
sit at tables. A new table sends a customer to the parent restaurant that all contexts
share, and a new table there draws a word from a uniform base over the vocabulary and one
unknown word. So a word that is new after one word leans on how many others it follows.

Seating is sampled by Gibbs: given all totals, the tables of each word in each context are
drawn from their conditional distribution, then its tables in the parent. Scores average the
predictive probabilities of several samples, after some that are thrown away.

On Spark, texts become blocks of word numbers, and word pairs are summed within a block
before they are shuffled. Each block sends its pairs to shards as compressed arrays and gets
arrays in the same order back, so the many pairs never become rows. Blocks look up what
is known of their words in the same way. A pair said once has one
table whatever happens, so only pairs said more often take part in sampling; tables of words
and pairs meet by joins, and Spark's driver sees sums over the whole vocabulary alone. Words
are told apart by 64-bit hashes: among a billion distinct words, two would be taken for one
with a chance of a few percent.

Defined results: null and empty texts are an end token alone; repeated rows are scored each;
without training texts all words are equally unknown.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.llm.words import batch_words, row_slices, word_hashes
from dugout.session import brief_shuffles, materialize, remove_materialized, ship_package

END = "\n"
BLOCK_BYTES = 16 << 20
EXACT = 64
SHARD_TOKENS = 2_000_000
SPREAD = 1_000_003
STRENGTH = 1.0


def _stirling(discount: float) -> np.ndarray:
    """Log of the generalised Stirling numbers: ways to seat c customers at t tables, weighted by table sizes."""
    ways = np.full((EXACT + 1, EXACT + 1), -np.inf)
    ways[0, 0] = 0.0
    t = np.arange(1, EXACT + 1)
    for c in range(EXACT):
        ways[c + 1, 1:] = np.logaddexp(ways[c, :-1], ways[c, 1:] + np.log(np.maximum(c - discount * t, 1e-300)))
    return ways


def draw_tables(rng: np.random.Generator, ways: np.ndarray, customers: np.ndarray, fresh: np.ndarray, discount: float) -> np.ndarray:
    """Tables for each word's customers, when ``fresh`` is a new table's weight for that word.

    Up to 64 customers the number is drawn exactly. Further ones are seated in groups of an
    eighth of those before, during which the chance of a new table hardly moves.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    first = np.minimum(customers, EXACT)
    for c in np.unique(first[first > 1]):
        at = np.flatnonzero(first == c)
        t = np.arange(1, c + 1)
        weight = ways[c, 1:c + 1] + np.log(fresh[at])[:, None] * t
        total = np.cumsum(np.exp(weight - weight.max(axis=1, keepdims=True)), axis=1)
        tables[at] = 1 + (total < rng.random(len(at))[:, None] * total[:, -1:]).sum(axis=1)
    at, seated = np.flatnonzero(customers > EXACT), EXACT
    while len(at):
        group = np.minimum(seated // 8, customers[at] - seated)
        chance = fresh[at] / (seated - discount * tables[at] + fresh[at])
        tables[at] += rng.binomial(group, chance)
        seated += seated // 8
        at = at[customers[at] > seated]
    return tables


def packed(numbers: np.ndarray, kind: str = "<u4") -> bytes:
    """Numbers (whole ones below 2**32, or of another ``kind``), compressed with their low bytes first, then the next ones, and so on."""
    planes = np.ascontiguousarray(numbers.astype(kind).view(np.uint8).reshape(-1, np.dtype(kind).itemsize).T)
    return len(numbers).to_bytes(4, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(parts: pa.ChunkedArray, kind: str = "<u4") -> list[np.ndarray]:
    """The numbers of each packed value."""
    width = np.dtype(kind).itemsize

    def numbers(part: bytes) -> np.ndarray:
        size = int.from_bytes(part[:4], "little")
        planes = np.frombuffer(pa.decompress(part[4:], size * width, "zstd", asbytes=True), np.uint8)
        return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).ravel().astype(np.int64 if kind == "<u4" else kind)

    return [numbers(part) for part in parts.to_pylist()]


def distinct_places(keys: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``keys``, from 0 to below ``bound``, in order, and each key's place among them."""
    bits = len(keys).bit_length()
    if not len(keys) or bound << bits > 1 << 63:
        return np.unique(keys, return_inverse=True)
    # Sorting numbers that hold both key and position is several times faster than sorting positions by key.
    both = np.sort(keys << bits | np.arange(len(keys)))
    key, position = both >> bits, both & (1 << bits) - 1
    new = np.r_[True, key[1:] != key[:-1]]
    place = np.empty(len(keys), np.int64)
    place[position] = np.cumsum(new) - 1
    return key[new], place


def by_shard(shard: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order in which things go to their shards, the shards that get any, and where the things of each begin."""
    order = np.argsort(shard.astype(np.uint16) if shards < 1 << 16 else shard, kind="stable")
    shard = shard[order]
    starts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]][:len(shard)])
    return order, shard[starts], starts


BLOCK = "block long, id array<long>, train array<boolean>, sizes array<int>, codes binary, "


def word_blocks(docs: DataFrame) -> DataFrame:
    """Texts as blocks of about 16 MB: ids, sizes, packed word codes with an end after each text, and the
    words' hashes, the end's last, with their ``uses`` in training texts."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = word_hashes(pa.array([END]))
        for batch in batches:
            for start, stop in row_slices(batch["text"], BLOCK_BYTES):
                part = batch.slice(start, stop - start)
                words, counts = batch_words(part["text"])
                coded = words.dictionary_encode()
                sizes = counts + 1
                codes = np.full(sizes.sum(), len(coded.dictionary), np.int32)
                inside = np.ones(len(codes), bool)
                inside[np.cumsum(sizes) - 1] = False
                codes[inside] = coded.indices.to_numpy(zero_copy_only=False)
                hashes = np.r_[word_hashes(coded.dictionary), end].view(np.int64)
                train = part["train"].to_numpy(zero_copy_only=False).astype(bool)
                uses = np.bincount(codes[np.repeat(train, sizes)], minlength=len(hashes))
                lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in
                         (part["doc_id"], part["train"], pa.array(sizes, pa.int32()), pa.array(hashes), pa.array(uses, pa.int32()))]
                yield pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().int >> 65]), *lists[:3], pa.array([packed(codes)], pa.binary()), *lists[3:]],
                                                 names=["block", "id", "train", "sizes", "codes", "hashes", "uses"])

    return docs.select(F.col("doc_id").cast("long"), "text", "train").mapInArrow(pack, BLOCK + "hashes array<long>, uses array<int>")


def number_words(blocks: DataFrame) -> DataFrame:
    """The words of training texts: ``hash``, uses ``n``, and ``word``, a number from 0 on."""
    said = blocks.select(F.explode(F.arrays_zip("hashes", "uses")).alias("of")).groupBy(F.col("of.hashes").alias("hash")).agg(F.sum("of.uses").alias("n"))
    # The id made here is the task's number and the row's number in it.
    counted = materialize(said.where("n > 0").withColumn("row", F.monotonically_increasing_id()), "vocabulary") \
        .withColumn("task", F.shiftright("row", 33))
    tasks = counted.groupBy("task").agg(F.count("*").alias("size"), F.min("row").alias("first"))
    starts = tasks.select("task", (F.sum("size").over(Window.orderBy("task")) - F.col("size") - F.col("first")).alias("start"))
    return counted.join(F.broadcast(starts), "task").select("hash", "n", (F.col("row") + F.col("start")).alias("word"))


def look_up(blocks: DataFrame, column: str, known: DataFrame, shards: int) -> DataFrame:
    """What ``known`` (key, and as many ``values`` for each) says of the numbers in a column of the blocks.

    Blocks send their numbers to shards as arrays. The answers, one row for each block and shard, are read by ``looked_up``.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                keys = batch[column].slice(i, 1).flatten().to_numpy()
                order, to, starts = by_shard(keys % shards, shards)
                yield pa.RecordBatch.from_arrays([pa.array(to, pa.int32()), pa.array(np.full(len(to), batch["block"][i].as_py())),
                                                  pa.array([x.tobytes() for x in np.split(keys[order], starts[1:])], pa.binary())], names=["shard", "block", "keys"])

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known["key"].to_numpy())
        keys = known["key"].to_numpy()[order]
        values = pc.list_flatten(known["values"]).to_numpy().reshape(len(keys), -1 if len(keys) else 1)[order]
        found = []
        for part in asked["keys"].to_pylist():
            part = np.frombuffer(part, np.int64)
            at = np.searchsorted(keys, part)
            is_known = at < len(keys)
            is_known[is_known] = keys[at[is_known]] == part[is_known]
            found.append([packed(is_known), packed(values[at[is_known]].T.ravel(), "<f8")])
        return pa.table({"of_block": asked["block"], "shard": asked["shard"], "is_known": pa.array([x[0] for x in found], pa.binary()),
                         "values": pa.array([x[1] for x in found], pa.binary())})

    return blocks.select("block", column).mapInArrow(ask, "shard int, block long, keys binary").groupBy("shard") \
        .cogroup(known.select(F.pmod("key", F.lit(shards)).cast("int").alias("of_shard"), "key", "values").groupBy("of_shard")) \
        .applyInArrow(answer, "of_block long, shard int, is_known binary, values binary")


def looked_up(keys: np.ndarray, answers: pa.Table, shards: int, missing: list[float]) -> np.ndarray:
    """The values found for each of a block's numbers, a column each; ``missing`` for those that aren't known."""
    answers, values = answers.sort_by("shard"), np.tile(np.array(missing, np.float64)[:, None], len(keys))
    at = by_shard(keys % shards, shards)[0][np.concatenate(unpacked(answers["is_known"])) > 0]
    if len(at):
        values[:, at] = np.concatenate([x.reshape(len(missing), -1) for x in unpacked(answers["values"], "<f8")], axis=1)
    return values


def number_blocks(blocks: DataFrame, vocabulary: DataFrame, shards: int = 1) -> DataFrame:
    """The blocks with the ``words`` numbered as in the vocabulary instead of hashes; -1 are words that no training text has."""

    def number(texts: pa.Table, found: pa.Table) -> pa.Table:
        words = looked_up(texts["hashes"].combine_chunks().flatten().to_numpy(), found, shards, [-1])[0]
        return texts.drop_columns(["hashes"]).append_column("words", pa.array([words.astype(np.int64)]))

    numbers = vocabulary.select(F.col("hash").alias("key"), F.array(F.col("word").cast("double")).alias("values"))
    return blocks.drop("uses").groupBy("block").cogroup(look_up(blocks, "hashes", numbers, shards).groupBy("of_block")) \
        .applyInArrow(number, BLOCK + "words array<long>")


def block_pairs(codes: np.ndarray, words: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of a word and the one before it, as before * len(words) + word, and each token's place among them.

    Also the places of pairs that training texts may have, in the order in which they go to shards, those shards, and where
    the pairs of each begin.
    Every text ends with the end token, so that is what stands before the next one's first word.
    """
    before = np.r_[len(words) - 1, codes[:-1]].astype(np.int64)
    distinct, place = distinct_places(before * len(words) + codes, len(words) ** 2)
    before, word = words[distinct // len(words)], words[distinct % len(words)]
    sent = np.flatnonzero((before >= 0) & (word >= 0))
    order, to, starts = by_shard((before[sent] * SPREAD + word[sent]) % shards, shards)
    return distinct, place, sent[order], to, starts


def said_pairs(blocks: DataFrame, shards: int) -> DataFrame:
    """The distinct pairs of each block, a row for each shard: packed word numbers ``before`` and ``word``, and ``uses`` in training texts."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                train, sizes, words = (batch[c].slice(i, 1).flatten().to_numpy(zero_copy_only=False) for c in ("train", "sizes", "words"))
                distinct, place, sent, to, starts = block_pairs(unpacked(batch["codes"].slice(i, 1))[0], words, shards)
                uses = np.bincount(place[np.repeat(train, sizes)], minlength=len(distinct))[sent]
                columns = [[packed(x) for x in np.split(column, starts[1:])] if len(starts) else []
                           for column in (words[distinct[sent] // len(words)], words[distinct[sent] % len(words)], uses)]
                yield pa.RecordBatch.from_arrays([pa.array(to, pa.int32()), pa.array(np.full(len(to), batch["block"][i].as_py())),
                                                  *[pa.array(x, pa.binary()) for x in columns]], names=["shard", "block", "before", "word", "uses"])

    return blocks.select("block", "train", "sizes", "codes", "words").mapInArrow(pairs, "shard int, block long, before binary, word binary, uses binary")


def _lists(rows: int, parts: int, **columns: np.ndarray) -> pa.ListArray:
    """A column of structs: empty lists in the first ``rows``, then all values in ``parts`` lists."""
    values = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in columns.values()], list(columns))
    return pa.ListArray.from_arrays(pa.array(np.r_[np.zeros(rows), np.linspace(0, len(values), parts + 1)].astype(np.int32)), values)


def count_pairs(said: DataFrame) -> DataFrame:
    """Sum up the pairs of all blocks, shard by shard.

    Rows with a ``block`` hold packed ``links``, one for each pair that the block sent: 0 if no training text has it, 1 if it
    is said once, and from 2 on the shard's pairs said more often, by number. The other rows list those ``pairs``, and for
    each word in how many pairs of the shard it comes last (``sent``) and first (``followers``).
    """

    def count(said: pa.Table) -> pa.Table:
        before, word, uses = (unpacked(said[c]) for c in ("before", "word", "uses"))
        ends = np.cumsum([len(x) for x in uses])[:-1]
        distinct, place = np.unique(np.concatenate(before) << 32 | np.concatenate(word), return_inverse=True)
        n = np.bincount(place, np.concatenate(uses)).astype(np.int64)
        links = np.where(n > 1, np.cumsum(n > 1) + 1, n)[place]
        before, word = distinct >> 32, distinct & 0xFFFFFFFF
        words, at = np.unique(np.r_[word[n > 0], before[n > 0]], return_inverse=True)
        sent, followers = (np.bincount(x, minlength=len(words)) for x in np.split(at, 2))
        rows, parts = len(said), 1 + len(distinct) // 50_000
        return pa.table({
            "shard": pa.array([said["shard"][0].as_py()] * (rows + parts), pa.int32()),
            "block": pa.array(said["block"].to_pylist() + [None] * parts, pa.int64()),
            "links": pa.array([packed(x) for x in np.split(links, ends)] + [None] * parts, pa.binary()),
            "pairs": _lists(rows, parts, before=before[n > 1], word=word[n > 1], n=n[n > 1]),
            "words": _lists(rows, parts, word=words, sent=sent, followers=followers)})

    return said.groupBy("shard").applyInArrow(count, "shard int, block long, links binary, pairs array<struct<before:long,word:long,n:long>>, "
                                                     "words array<struct<word:long,sent:long,followers:long>>")


def answer_blocks(counted: DataFrame, seats: DataFrame, shards: int, samples: int) -> DataFrame:
    """For every pair that a block sent, in the same order: its customers ``n`` and their tables in all samples (``kept``), packed."""

    def answer(asked: pa.Table, seated: pa.Table) -> pa.Table:
        order = np.argsort(seated["before"].to_numpy() << 32 | seated["word"].to_numpy())
        n = np.r_[0, 1, seated["n"].to_numpy()[order]]
        kept = np.r_[0, samples, np.rint(seated["tables"].to_numpy()[order] * samples)]
        links = unpacked(asked["links"])
        return pa.table({"of_block": asked["block"], "shard": asked["shard"], "n": pa.array([packed(n[x]) for x in links], pa.binary()),
                         "kept": pa.array([packed(kept[x]) for x in links], pa.binary())})

    of_shard = ((F.col("before") * SPREAD + F.col("word")) % shards).cast("int").alias("of_shard")
    return counted.where("block is not null").select("shard", "block", "links").groupBy("shard") \
        .cogroup(seats.select(of_shard, "before", "word", "n", "tables").groupBy("of_shard")) \
        .applyInArrow(answer, "of_block long, shard int, n binary, kept binary")


def _discount(once: int, twice: int) -> float:
    """The usual estimate from how many things were seen once and twice."""
    return min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)


def seat_parent(words: DataFrame, parent_tables: float, seed: int) -> tuple[DataFrame, float, float]:
    """Draw the parent's tables for the customers (``sent``) of each word.

    Adds ``chance``, the parent's probability of the word. Also returns that of an unknown word and the number of tables.
    """
    size, sent, once, twice = words.agg(F.count("*"), F.coalesce(F.sum("sent"), F.lit(0)), F.count_if(F.col("sent") == 1), F.count_if(F.col("sent") == 2)).first()
    discount = _discount(once, twice)
    base = (STRENGTH + discount * (parent_tables or size)) / (size + 1)
    fields = words.columns

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ways = _stirling(discount)
        for batch in batches:
            customers = batch["sent"].to_numpy()
            rng = np.random.default_rng([seed, len(customers), int(customers.sum())])
            tables = draw_tables(rng, ways, customers, np.full(len(customers), base), discount)
            chance = (customers - discount * tables + base) / (sent + STRENGTH)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tables), pa.array(chance)], names=[*fields, "tables", "chance"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in words.schema) + ", tables double, chance double"
    seated = materialize(words.mapInArrow(seat, schema), "parent-restaurant")
    # Probabilities must add up to one, so the unknown word gets what the tables drawn leave.
    tables = seated.agg(F.coalesce(F.sum("tables"), F.lit(0.0))).first()[0]
    free = (STRENGTH + discount * tables) / (size + 1)
    return seated.withColumn("chance", F.col("chance") + (free - base) / (sent + STRENGTH)), free / (sent + STRENGTH), tables


def seat_contexts(shared: DataFrame, words: DataFrame, discount: float, seed: int) -> DataFrame:
    """Draw ``tables`` for the customers (``n``) of every pair, given the totals of its context and the parent's chance of its word."""

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ways = _stirling(discount)
        for batch in batches:
            customers = batch["n"].to_numpy()
            fresh = (STRENGTH + discount * batch["followers"].to_numpy()) * batch["chance"].to_numpy()
            rng = np.random.default_rng([seed, len(customers), int(customers.sum())])
            tables = draw_tables(rng, ways, customers, fresh, discount)
            yield pa.RecordBatch.from_arrays([batch["before"], batch["word"], batch["n"], batch["kept"], pa.array(tables.astype(np.int64))],
                                             names=["before", "word", "n", "kept", "tables"])

    return shared.join(words.select(F.col("word").alias("before"), "followers"), "before").join(words.select("word", "chance"), "word") \
        .select("before", "word", "n", "kept", "followers", "chance").mapInArrow(seat, "before long, word long, n long, kept long, tables long")


def fit(pairs: DataFrame, sweeps: int, burn_in: int, counts: DataFrame | None = None) -> tuple[DataFrame, DataFrame, list[float], float]:
    """Sample the seating of all ``pairs`` (before, word, n).

    Pairs said once may be left out if ``counts`` has each word's uses (n) and the numbers of all
    distinct pairs in which it comes last (sent) and first (followers).

    Returns the words (n, and for each kept sample ``followers``, the tables of the word's own restaurant, and ``chances``,
    the parent's probability of the word), the pairs with their mean ``tables``, the unknown word's chances, and the discount.
    """
    # Every pair has a table at least; sampling only moves the number of further ones.
    if counts is None:
        counts = pairs.select("word", "n", F.lit(1).alias("sent"), F.lit(0).alias("followers")) \
            .unionAll(pairs.select("before", F.lit(0), F.lit(0), F.lit(1)))
    counts = materialize(counts.groupBy("word").agg(*[F.sum(c).cast("long").alias(c) for c in ("n", "sent", "followers")]), "word-counts")
    often, twice = pairs.agg(F.count_if(F.col("n") > 1), F.count_if(F.col("n") == 2)).first()
    discount = _discount((counts.agg(F.sum("sent")).first()[0] or 0) - often, twice)
    shared = pairs.where("n > 1").withColumn("kept", F.lit(0).cast("long"))
    words, _, parent_tables = seat_parent(counts, 0.0, 0)
    none = F.array().cast("array<double>")
    samples, unknown = counts.select("word", "n", none.alias("all_followers"), none.alias("all_chances")), []
    seated = None
    for sweep in range(1, sweeps + 1):
        before, seated = (words, seated), materialize(seat_contexts(shared, words, discount, sweep), "context-restaurants")
        more = seated.where("tables > 1").select("word", (F.col("tables") - 1).alias("sent"), F.lit(0).alias("followers")) \
            .unionAll(seated.where("tables > 1").select("before", F.lit(0), F.col("tables") - 1))
        totals = materialize(counts.unionByName(more.withColumn("n", F.lit(0))).groupBy("word")
                             .agg(*[F.sum(c).cast("long").alias(c) for c in ("n", "sent", "followers")]), "word-totals")
        words, rest, parent_tables = seat_parent(totals, parent_tables, sweep)
        remove_materialized(totals)
        shared = seated.withColumn("kept", F.col("kept") + (F.col("tables") if sweep > burn_in else 0)).drop("tables")
        if sweep > burn_in:
            unknown.append(rest)
            samples = samples.join(words.select("word", "followers", "chance"), "word").select(
                "word", "n", F.array_append("all_followers", F.col("followers").cast("double")).alias("all_followers"),
                F.array_append("all_chances", F.col("chance")).alias("all_chances"))
        if sweep <= burn_in + 1:
            remove_materialized(before[0])  # a sample that was thrown away
        if before[1] is not None:
            remove_materialized(before[1])
    seats = pairs.where("n = 1").select("before", "word", "n", F.lit(1.0).alias("tables")) \
        .unionAll(shared.select("before", "word", "n", F.col("kept") / (sweeps - burn_in)))
    return samples.withColumnsRenamed({"all_followers": "followers", "all_chances": "chances"}), seats, unknown, discount


def score_texts(spark: SparkSession, docs: DataFrame, sweeps: int = 3, burn_in: int = 1) -> DataFrame:
    """Score every text (doc_id, text, train) by the model that those with ``train`` teach.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (add-one word
    frequencies) and score (the model), both log10 of the text's probability.
    """
    ship_package(spark)
    with brief_shuffles(spark):
        hashed = materialize(word_blocks(docs), "word-blocks", compression="zstd")
        vocabulary = materialize(number_words(hashed), "word-numbers")
        n_tokens = hashed.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda total, size: total + size))).first()[0] or 0
        shards = 1 + n_tokens // SHARD_TOKENS
        word_shards = 1 + shards // 4
        blocks = materialize(number_blocks(hashed, vocabulary, word_shards), "numbered-blocks", compression="zstd")
        remove_materialized(hashed)
        n_train, n_words = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        counted = materialize(count_pairs(said_pairs(blocks, shards)), "counted-pairs", compression="zstd")
        counts = vocabulary.select("word", "n", F.lit(0).alias("sent"), F.lit(0).alias("followers")) \
            .unionAll(counted.select(F.explode("words").alias("of")).select("of.word", F.lit(0), "of.sent", "of.followers"))
        pairs = counted.select(F.explode("pairs").alias("of")).select("of.*")
        words, seats, unknown, discount = fit(pairs, sweeps, burn_in, counts)
        answers = materialize(answer_blocks(counted, seats, shards, len(unknown)), "seated-pairs")
        remove_materialized(counted)
    known = words.select(F.col("word").alias("key"), F.concat(F.array(F.col("n").cast("double")), "followers", "chances").alias("values"))
    of_words = look_up(blocks, "words", known, word_shards).withColumns({c: F.lit(None).cast("binary") for c in ("seated", "kept")})
    of_pairs = answers.select("of_block", "shard", *[F.lit(None).cast("binary").alias(c) for c in ("is_known", "values")], F.col("n").alias("seated"), "kept")

    def add_up(texts: pa.Table, found: pa.Table) -> pa.Table:
        ids, train, sizes, numbers = (texts[c].combine_chunks().flatten() for c in ("id", "train", "sizes", "words"))
        sizes, numbers, codes, size = sizes.to_numpy(), numbers.to_numpy(), unpacked(texts["codes"])[0], len(numbers)
        distinct, place, sent, *_ = block_pairs(codes, numbers, shards)
        of_word = pc.is_valid(found["is_known"])
        met = found.filter(pc.invert(of_word)).sort_by("shard")
        n, *values = looked_up(numbers, found.filter(of_word), word_shards, [0, *[0] * len(unknown), *unknown])
        followers, chances = values[:len(unknown)], values[len(unknown):]
        seated = np.zeros(len(distinct))
        if len(sent):
            seated[sent] = np.concatenate(unpacked(met["seated"])) - discount / len(unknown) * np.concatenate(unpacked(met["kept"]))
        before, word = distinct // size, distinct % size
        # A context has as many customers as its word has uses: each is followed by a word or an end.
        fresh = sum((STRENGTH + discount * followers[s][before]) * chances[s][word] for s in range(len(unknown))) / len(unknown)
        score = np.log10((seated + fresh) / (n[before] + STRENGTH))
        starts = np.r_[0, np.cumsum(sizes)[:-1]]
        base = np.log10((n + 1) / (n_train + n_words + 1))
        return pa.table({"doc_id": ids, "held_out": pc.invert(train), "n_tokens": sizes.astype(np.int64),
                         "n_known": np.add.reduceat((n > 0).astype(np.int64)[codes], starts),
                         "train_tokens": np.full(len(sizes), n_train, np.int64), "base_score": np.add.reduceat(base[codes], starts),
                         "score": np.add.reduceat(score[place], starts)})

    return blocks.groupBy("block").cogroup(of_words.unionAll(of_pairs).groupBy("of_block")).applyInArrow(
        add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log10 probability of every document; a seventh of the ids is held out from training."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return score_texts(spark, docs.select("doc_id", "text", (~held_out).alias("train")))
