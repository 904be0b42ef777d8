"""Passages that documents share, also when copied loosely, by collinear chaining.

Each text is sampled by minimizers: of every few neighbouring five-word shingles, the one
with the smallest hash is a seed, so two texts that share a run of words share its seeds.
Seeds count only where repeated ones follow each other for the length of a passage. The first
document that holds a seed so stands for all others, so a passage in a million documents gives
a million matches and not their pairs. Where that leaves a run of repeated seeds uncovered, as
earlier documents hold parts of it, the first document with several of its seeds together is
taken. Matches of two documents that keep
their order are chained with a Fenwick tree, at a cost for gaps. Along a chain the seeds of
both sides are aligned, and every stretch in which enough of them agree is a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedcurator.llm.text import return_memory, slices, split_words
from feedcurator.session import work_dir

#: Words in a shingle, and neighbouring shingles of which one is a seed.
SHINGLE, WINDOW = 5, 10
#: Cost of a word between two matches of a chain, where a match is worth one, and most such words.
GAP_COST, MOST_GAP = 0.02, 40
#: Text handled at once, which bounds the memory of a task.
SLICE = 1 << 20
#: Words next to a place that are compared one by one for the exact ends of a passage.
AROUND = 2 * WINDOW
PASSAGE_SCHEMA = "doc_id long, first_word int, last_word int, source_id long, source_first int, source_last int, similarity double"


def word_hashes(words: pa.Array) -> np.ndarray:
    """64-bit hash of every word, hashing each distinct word once."""
    from xxhash import xxh3_64_intdigest

    coded = words.dictionary_encode()
    hashes = np.fromiter(map(xxh3_64_intdigest, coded.dictionary.to_numpy(zero_copy_only=False)), np.uint64, len(coded.dictionary))
    return hashes[coded.indices.to_numpy()]


def seeds(hashes: np.ndarray, first: np.ndarray, shingle: int = SHINGLE, window: int = WINDOW) -> np.ndarray:
    """Positions of the seeds among the words of texts laid end to end, and their hashes."""
    n = len(hashes) - shingle + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    mixed = np.zeros(n, np.uint64)
    for i in range(shingle):
        mixed = (mixed ^ hashes[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    whole = text[:n] == text[shingle - 1 :]
    ranked = np.where(whole, mixed, np.uint64(2**64 - 1))
    if n >= window:
        frames = np.lib.stride_tricks.sliding_window_view(ranked, window)
        places = np.unique(np.argmin(frames, axis=1) + np.arange(len(frames)))
    else:
        places = np.array([np.argmin(ranked)])
    # A text too short for a full window, or cut off by its neighbour, keeps its smallest, too.
    places = places[whole[places]]
    return places, mixed[places]


def diagonals(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The matches in an order in which those that move on alike follow each other, and where each such run starts.

    No step within a run is long enough to be worth a break.
    """
    order = np.lexsort((a, b - a))
    breaks = (np.diff((b - a)[order]) != 0) | (2 * GAP_COST * np.diff(a[order]) >= 1 - 1e-9)
    return order, np.concatenate([[0], np.flatnonzero(breaks) + 1, [len(a)]])


def chain(a: np.ndarray, b: np.ndarray, least: int = 0) -> list[np.ndarray]:
    """Best chains of matches (a[i], b[i]) that rise on both sides; every match is in one at most.

    Chains that span fewer than ``least`` words of the first side are left out.

    A chain is worth its matches less ``GAP_COST`` for every word that either side moves on.
    Matches that move on alike are linked as one, so a copy costs no more than its edits.
    """
    order, bounds = diagonals(a, b)
    first, last = order[bounds[:-1]], order[bounds[1:] - 1]
    worth = (np.diff(bounds) - GAP_COST * (a[last] - a[first] + b[last] - b[first])).tolist()
    ends = np.unique(b[last])
    below, rank = np.searchsorted(ends, b[first]).tolist(), (np.searchsorted(ends, b[last]) + 1).tolist()
    begun, done = (GAP_COST * (a[first] + b[first])).tolist(), (GAP_COST * (a[last] + b[last])).tolist()
    size, ended = len(ends), np.argsort(a[last], kind="stable").tolist()
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (size + 1)
    value, previous = [0.0] * len(first), [-1] * len(first)
    start, stop, next_ended = a[first].tolist(), a[last].tolist(), 0
    for i in np.lexsort((b[first], a[first])).tolist():
        # Runs that ended before this one starts can come before it.
        while stop[ended[next_ended]] < start[i]:
            own = ended[next_ended]
            at, entry, next_ended = rank[own], (value[own] + done[own], own), next_ended + 1
            while at <= size:
                if entry > tree[at]:
                    tree[at] = entry
                at += at & -at
        at, best = below[i], (0.0, -1)
        while at:
            if tree[at] > best:
                best = tree[at]
            at &= at - 1
        value[i] = worth[i]
        if best[0] > begun[i]:
            value[i], previous[i] = worth[i] + best[0] - begun[i], best[1]
    free, chains = [True] * len(first), []
    for i in np.argsort(-np.array(value), kind="stable").tolist():
        links = []
        while i >= 0 and free[i]:
            free[i] = False
            links.append(i)
            i = previous[i]
        if not links or stop[links[0]] - start[links[-1]] + SHINGLE < least:
            continue
        own = [order[bounds[i] : bounds[i + 1]] for i in links[::-1]]
        if len(own) > 1:
            own = [np.concatenate(own)]
            far = (np.diff(a[own[0]]) > MOST_GAP) | (np.diff(b[own[0]]) > MOST_GAP)
            if far.any():
                own = np.split(own[0], np.flatnonzero(far) + 1)
        chains += own
    return chains


def stretches(a: np.ndarray, b: np.ndarray, words: np.ndarray, min_words: int, similarity: float) -> Iterator[tuple[int, int]]:
    """First and last match of the stretches of a chain that are long enough and agree enough.

    ``a`` and ``b`` number the seeds of both sides, ``words`` are their places (one row a side).
    The stretches are few, may overlap, and cover every match that lies in any such stretch.
    """
    n = len(a)
    # From i to j enough seeds agree where neither surplus falls by more than 1 - similarity.
    surplus = np.arange(n) - similarity * np.stack([a, b])
    least = surplus - (1 - similarity) - 1e-9
    reach = np.array([i + np.flatnonzero((surplus[:, i:] >= least[:, i : i + 1]).all(axis=0))[-1] for i in range(n)])
    starts = np.flatnonzero((words[:, reach] - words[:, : len(reach)]).min(axis=0) + SHINGLE >= min_words)
    end = -1
    while len(starts := starts[reach[starts] > end]):
        # Of those that leave no match out, the one that reaches farthest.
        near = starts[starts <= max(end + 1, starts[0])]
        first = int(near[np.argmax(reach[near])])
        end = int(reach[first])
        yield first, end


def passages_of(matches: dict[str, np.ndarray], min_words: int, similarity: float) -> Iterator[tuple]:
    """Aligned passages of one pair of documents: word ranges on both sides, and the share of
    seeds that agree along the passage."""
    a, b = matches["word"], matches["source_word"]
    places = [matches[name].tolist() for name in ("word", "source_word", "seed", "source_seed")]
    for own in chain(a, b, min_words):
        x, y = int(own[0]), int(own[-1])
        words, source_words, seeds_, source_seeds = ((place[x], place[y]) for place in places)
        if min(words[1] - words[0], source_words[1] - source_words[0]) + SHINGLE < min_words:
            continue
        along = max(seeds_[1] - seeds_[0], source_seeds[1] - source_seeds[0]) + 1
        if len(own) >= similarity * along:
            yield words[0], words[1] + SHINGLE - 1, source_words[0], source_words[1] + SHINGLE - 1, len(own) / along
            continue
        seed, source_seed = matches["seed"][own], matches["source_seed"][own]
        for first, last in stretches(seed, source_seed, np.stack([a[own], b[own]]), min_words, similarity):
            i, j = own[first], own[last]
            along = max(seed[last] - seed[first], source_seed[last] - source_seed[first]) + 1
            yield int(a[i]), int(a[j]) + SHINGLE - 1, int(b[i]), int(b[j]) + SHINGLE - 1, (last - first + 1) / float(along)


def plain_copies(values: np.ndarray, spanned: int, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Picks the sources whose matches with a document need no chaining, all at once.

    ``values``: source, word, seed, source word and source seed of the matches, sorted. Where
    both sides of a source move on alike and no step is worth breaking a chain, the one chain
    is all of them. Returns where each source's matches start, with their number at the end,
    which sources are settled, and the passages among those: first and last match and the
    share of seeds that agree.
    """
    source, word, seed, source_word, source_seed = values
    bounds = np.concatenate([[0], np.flatnonzero(np.diff(source)) + 1, [len(source)]])
    first, last = bounds[:-1], bounds[1:] - 1
    breaks = (np.diff(source_word - word) != 0) | (np.diff(source_seed - seed) != 0) | (2 * GAP_COST * np.diff(word) >= 1 - 1e-9)
    before = np.append(0, np.cumsum(breaks))
    share = (last - first + 1) / (seed[last] - seed[first] + 1)
    settled = (before[last] == before[first]) & (share >= similarity)
    long = settled & (word[last] - word[first] + SHINGLE >= spanned)
    return bounds, settled, np.stack([first[long], last[long], share[long]])


def in_long_runs(found: DataFrame, least_words: int) -> DataFrame:
    """Seeds that several documents hold, where such seeds run on for ``least_words`` in a document.

    Every passage lies in such a run on both of its sides.
    """
    holders = found.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    repeated = found.join(holders.where("last > first").select("hash"), "hash", "left_semi")
    in_order, in_run = Window.partitionBy("doc_id").orderBy("word"), Window.partitionBy("doc_id", "run")
    apart = F.when(F.col("word") - F.lag("word").over(in_order) > MOST_GAP, 1).otherwise(0)
    runs = repeated.withColumn("apart", apart).withColumn("run", F.sum("apart").over(in_order))
    length = F.max("word").over(in_run) - F.min("word").over(in_run) + SHINGLE
    return runs.withColumn("length", length).where(F.col("length") >= least_words).select(found.columns)


def open_runs(words: np.ndarray, spans: list[tuple[int, int]], least_words: int) -> Iterator[tuple[int, int]]:
    """Runs of matched seeds that are long enough for a passage and not covered by ``spans``."""
    words = np.unique(words)
    covered = np.zeros(len(words), bool)
    for first, last in spans:
        covered[np.searchsorted(words, first - WINDOW) : np.searchsorted(words, last + WINDOW, "right")] = True
    cuts = np.flatnonzero(np.diff(words) > MOST_GAP) + 1
    for run, done in zip(np.split(words, cuts), np.split(covered, cuts)):
        if run[-1] - run[0] + SHINGLE >= least_words and not done.all():
            yield int(run[0]), int(run[-1])


def align(matches: DataFrame, min_words: int, spanned: int, similarity: float) -> DataFrame:
    """Passages of ``spanned`` words and more along matches of doc_id, word, seed, source and reach.

    Rows without a source are runs of matches that passages of ``min_words`` leave uncovered.
    """
    names = ("word", "seed", "source_word", "source_seed")
    source = [F.coalesce(f"source.{name}", F.lit(0)).alias(to) for name, to in (("doc_id", "source_id"), ("word", "source_word"), ("seed", "source_seed"))]
    own = F.struct("word", "seed", "reach", *source)

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result = []
            for doc, own in zip(batch["doc_id"].to_pylist(), batch["matches"]):
                values = np.stack([own.values.field(name).to_numpy().astype(np.int64) for name in ("source_id", *names)])
                reach = own.values.field("reach").to_numpy()
                values = with_members(values, reach) if reach.any() else values
                values, spans = values[:, np.lexsort(values[::-1])], []
                if not values.size:
                    continue
                values = values[:, np.append(True, (np.diff(values) != 0).any(axis=0))]
                bounds, settled, copies = plain_copies(values, spanned, similarity)
                i, j = copies[:2].astype(np.int64)
                ends = values[1, i], values[1, j] + SHINGLE - 1, values[0, i], values[3, i], values[3, j] + SHINGLE - 1
                ends = [x.tolist() for x in ends]
                result += zip([doc] * len(i), *ends, copies[2].tolist())
                spans += [(a, b) for a, b in zip(*ends[:2]) if b - a + 1 >= min_words]
                for k in np.flatnonzero(~settled).tolist():
                    part = values[:, bounds[k] : bounds[k + 1]]
                    if part[1, -1] - part[1, 0] + SHINGLE >= spanned:
                        for a, b, c, d, share in passages_of(dict(zip(names, part[1:])), spanned, similarity):
                            result.append((doc, a, b, int(part[0, 0]), c, d, share))
                            if min(b - a, d - c) + 1 >= min_words:
                                spans.append((a, b))
                result += [(doc, a, b, None, None, None, None) for a, b in open_runs(values[1], spans, spanned)]
            columns = list(zip(*result)) or [()] * 7
            types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.float64()]
            columns = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "first_word", "last_word", "source_id", "source_first", "source_last", "similarity"])
        return_memory()

    return matches.groupBy("doc_id").agg(F.collect_list(own).alias("matches")).mapInArrow(passages, PASSAGE_SCHEMA)


def run_keys(place: np.ndarray, hashes: np.ndarray, seed: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """One hash for each seed and those up to ``reach`` words on, with their distances, and their number.

    ``place`` rises, by more than ``reach`` from text to text.
    """
    size = np.searchsorted(place, place + reach, "right") - np.arange(len(place))
    keys = np.full(len(place), reach, np.uint64)
    for k in range(int(size.max(initial=0))):
        own = np.flatnonzero(size > k)
        apart = ((place[own + k] - place[own]) << 32) + seed[own + k] - seed[own]
        for value in (hashes[own + k].view(np.uint64), apart.view(np.uint64)):
            keys[own] = (keys[own] ^ value) * np.uint64(0x9E3779B97F4A7C15)
            keys[own] ^= keys[own] >> np.uint64(29)
    return keys.view(np.int64), size


def run_matches(found: DataFrame, left: DataFrame, reaches: tuple[int, ...]) -> DataFrame:
    """Matches of the seeds in the runs ``left`` with the first document that holds several together.

    Each seed and those in the next words, up to each of ``reaches``, count as one. So a document
    that holds only single seeds of a passage does not stand for it. Seeds without a match come
    with a negative reach.
    """
    spark, path = found.sparkSession, work_dir(found.sparkSession, "passage-keys")
    spans = left.groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "last_word")).alias("spans"))
    is_open = F.coalesce(F.exists("spans", lambda x: F.col("word").between(x.first_word, x.last_word)), F.lit(False))
    seeds_of = found.join(spans, "doc_id", "left").select("doc_id", "word", "seed", "hash", is_open.alias("open"))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_documents(batches):
            doc, word, seed, hashes = (table[name].to_numpy() for name in ("doc_id", "word", "seed", "hash"))
            place = (np.cumsum(np.diff(doc, prepend=doc[:1]) != 0) << 32) + word
            for reach in reaches:
                key, size = run_keys(place, hashes, seed.astype(np.int64), reach)
                columns = table.drop_columns("hash").append_column("key", pa.array(key)).append_column("reach", pa.array(np.full(len(key), reach, np.int32)))
                yield from columns.filter(pa.array((size > 1) | table["open"].to_numpy())).combine_chunks().to_batches()
        return_memory()

    in_order = seeds_of.repartition("doc_id").sortWithinPartitions("doc_id", "word")
    in_order.mapInArrow(keys, "doc_id long, word int, seed int, open boolean, key long, reach int").write.parquet(path)
    runs = spark.read.parquet(path)
    last = F.max(F.when(F.col("open"), F.col("doc_id")))
    first = runs.groupBy("key").agg(F.min(F.struct("doc_id", "word", "seed")).alias("source"), last.alias("last")).where("last > source.doc_id")
    matched = runs.where("open").join(first.select("key", "source"), "key", "left")
    reach = F.when(F.col("doc_id") > F.col("source.doc_id"), F.col("reach")).otherwise(-1)
    return matched.select("doc_id", "word", "seed", "source", reach.alias("reach"))


def whole_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of batches in order of doc_id, cut only between documents."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        doc = batch["doc_id"].to_numpy()
        start = int(np.searchsorted(doc, doc[-1])) if len(doc) else 0
        if start or (kept and len(doc) and kept[-1]["doc_id"][-1].as_py() != doc[0]):
            yield pa.Table.from_batches([*kept, batch.slice(0, start)])
            kept = []
        kept.append(batch.slice(start))
    if kept:
        yield pa.Table.from_batches(kept)


def with_members(values: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """Matches of all seeds that each match stands for: those up to ``reach`` words on."""
    word, at = np.unique(values[1], return_index=True)
    seed, values, reach = values[2][at], values[:, reach >= 0], reach[reach >= 0]
    begin = np.searchsorted(word, values[1])
    size = np.searchsorted(word, values[1] + reach, "right") - begin
    own = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
    source, first_word, first_seed, source_word, source_seed = np.repeat(values, size, axis=1)
    return np.stack([source, word[own], seed[own], source_word + word[own] - first_word, source_seed + seed[own] - first_seed])


def widest(found: DataFrame) -> DataFrame:
    """Passages that do not lie inside another one of their document."""
    before = Window.partitionBy("doc_id").orderBy("first_word", F.desc("last_word"), "source_id", "source_first").rowsBetween(Window.unboundedPreceding, -1)
    return found.withColumn("reached", F.max("last_word").over(before)).where("reached is null or last_word > reached").drop("reached")


def words_around(found: DataFrame, documents: DataFrame) -> DataFrame:
    """Hashes of the words before (backwards) and after both ends of passages, on both sides.

    Each text is read once for all places asked for, so a passage in many documents does not
    send its source's text to each of them.
    """
    ends = [("doc_id", "first_word"), ("doc_id", "last_word"), ("source_id", "source_first"), ("source_id", "source_last")]
    places = F.explode(F.array(*(F.struct(F.col(doc).alias("doc_id"), F.col(word).alias("at")) for doc, word in ends)))
    asked = found.select(places.alias("place")).select("place.*").distinct().groupBy("doc_id").agg(F.collect_list("at").alias("asked"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE):
            words, result = split_words(batch["text"]), []
            hashes = word_hashes(words.values).astype("<u4")
            for doc, own, a, b in zip(batch["doc_id"].to_pylist(), batch["asked"].to_pylist(), words.first, words.first[1:]):
                for at in own:
                    before, after = hashes[max(a, a + at - AROUND) : a + at], hashes[a + at + 1 : min(b, a + at + 1 + AROUND)]
                    if at < b - a:
                        result.append((doc, at, before[::-1].tobytes(), after.tobytes()))
            columns = list(zip(*result)) or [()] * 4
            types = [pa.int64(), pa.int32(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "at", "before", "after"])
        return_memory()

    texts = documents.join(asked, "doc_id").select("doc_id", "text", "asked")
    around = texts.mapInArrow(read, "doc_id long, at int, before binary, after binary")
    # Rows that share a doc_id may differ around a place; one of them counts.
    return around.groupBy("doc_id", "at").agg(F.min("before").alias("before"), F.min("after").alias("after"))


def with_exact_ends(found: DataFrame, documents: DataFrame, min_words: int) -> DataFrame:
    """Passages with both ends moved out as far as the words of both sides are equal.

    Those that then have fewer than ``min_words`` on either side are left out.
    """
    spark, path = found.sparkSession, work_dir(found.sparkSession, "passage-ends")

    @F.arrow_udf("int")
    def equal_words(own: pa.Array, other: pa.Array) -> pa.Array:
        """Number of equal word hashes before the first that differs."""
        result = []
        for x, y in zip(own.to_pylist(), other.to_pylist()):
            size = min(len(x or b""), len(y or b"")) // 4
            differ = np.flatnonzero(np.frombuffer(x or b"", "<u4")[:size] != np.frombuffer(y or b"", "<u4")[:size])
            result.append(int(differ[0]) if len(differ) else size)
        return pa.array(result, pa.int32())

    words_around(found, documents).write.parquet(path)
    around = spark.read.parquet(path)
    for doc, word, side, name in [
        ("doc_id", "first_word", "before", "own_before"),
        ("source_id", "source_first", "before", "source_before"),
        ("doc_id", "last_word", "after", "own_after"),
        ("source_id", "source_last", "after", "source_after"),
    ]:
        found = found.join(around.select(F.col("doc_id").alias(doc), F.col("at").alias(word), F.col(side).alias(name)), [doc, word], "left")
    back, on = equal_words("own_before", "source_before"), equal_words("own_after", "source_after")
    moved = found.withColumn("back", back).withColumn("on", on).select(
        "doc_id",
        (F.col("first_word") - F.col("back")).alias("first_word"),
        (F.col("last_word") + F.col("on")).alias("last_word"),
        "source_id",
        (F.col("source_first") - F.col("back")).alias("source_first"),
        (F.col("source_last") + F.col("on")).alias("source_last"),
        "similarity",
    )
    return moved.where(F.least(F.expr("last_word - first_word"), F.expr("source_last - source_first")) + 1 >= min_words)


def shared_passages(documents: DataFrame, min_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Passages of ``doc_id``, ``text`` rows that an earlier document (by doc_id) also holds.

    Returns one row per passage: doc_id, first_word and last_word (from 0; words end at ASCII
    white space, A-Z are lower-cased), the same of the source, and the share of sampled
    five-word shingles that agree. Both ends are exact, and both sides have ``min_words``. Null, empty and short texts have none; rows that share
    a doc_id count as one document; rows without a doc_id are left out, as no passage could
    name them. Other columns are ignored.
    """
    spark, path = documents.sparkSession, work_dir(documents.sparkSession, "passages")

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE):
            words = split_words(batch["text"])
            places, hashes = seeds(word_hashes(words.values), words.first)
            text = np.searchsorted(words.first, places, side="right") - 1
            number = np.arange(len(places)) - np.searchsorted(text, text)
            columns = [pa.array(hashes.view(np.int64)), batch["doc_id"].take(pa.array(text))]
            columns += [pa.array(places - words.first[text], pa.int32()), pa.array(number, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["hash", "doc_id", "word", "seed"])
        return_memory()

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    rows.mapInArrow(sample, "hash long, doc_id long, word int, seed int").write.parquet(path)
    # A passage of min_words surely spans so many words from its first to its last seed.
    spanned = min_words - 2 * (WINDOW - 1)
    kept = work_dir(spark, "passage-runs")
    in_long_runs(spark.read.parquet(path), spanned).write.parquet(kept)
    found = spark.read.parquet(kept)
    place = F.struct("doc_id", "word", "seed")
    shared = found.groupBy("hash").agg(F.min(place).alias("source"), F.max("doc_id").alias("last")).where("last > source.doc_id")
    matches = found.join(shared.select("hash", "source"), "hash").where("doc_id > source.doc_id").withColumn("reach", F.lit(0))
    aligned = work_dir(spark, "passages-aligned")
    align(matches, min_words, spanned, similarity).write.parquet(f"{aligned}/single")
    single = spark.read.parquet(f"{aligned}/single")
    left = single.where("source_id is null")
    passages = single.where("source_id is not null")
    if not left.isEmpty():
        # Every shared passage has a run of the second length; every holder of one of the third holds
        # min_words of it; the first finds copies with an edit every few seeds.
        reaches = (2 * WINDOW, spanned + SHINGLE - 1, min_words + WINDOW - 1 - SHINGLE)
        align(run_matches(found, left, reaches), min_words, spanned, similarity).write.parquet(f"{aligned}/runs")
        passages = passages.union(spark.read.parquet(f"{aligned}/runs").where("source_id is not null"))
    return widest(with_exact_ends(passages, rows, min_words))


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of the spans (first and last word) and the space after them."""
    words = split_words(pa.array([text]))
    data = text.encode()
    starts = [*words.starts.tolist(), len(data)]
    kept, at = [], 0
    for first, last in sorted(spans):
        if last + 1 < len(starts):
            kept.append(data[at : max(at, starts[first])])
            at = max(at, starts[last + 1])
    return b"".join([*kept, data[at:]]).decode()


def cut_passages(documents: DataFrame, found: DataFrame) -> DataFrame:
    """Cuts the passages ``found`` by :func:`shared_passages` from their documents.

    The first document of a passage keeps it. All columns stay, with ``n_chars``, if there,
    counted anew; a document of which no word is left goes.
    """

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array([without_words(text, [(x["a"], x["b"]) for x in own]) if own and text else text for text, own in pairs], pa.string())

    span, name = F.struct(F.col("first_word").alias("a"), F.col("last_word").alias("b")), "_spans"
    while name in documents.columns:
        name += "_"
    spans = found.groupBy("doc_id").agg(F.collect_list(span).alias(name))
    joined = documents.join(spans, "doc_id", "left").withColumn("text", cut("text", name))
    result = joined.where(F.col(name).isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in documents.columns:
        length = F.char_length("text").cast(documents.schema["n_chars"].dataType)
        result = result.withColumn("n_chars", F.when(F.col(name).isNull(), F.col("n_chars")).otherwise(length))
    return result.select(documents.columns)
