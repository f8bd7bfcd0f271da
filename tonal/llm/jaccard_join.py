"""Exact similarity join of documents on word n-grams, with adaptive multi-match prefixes.

Two documents link when the Jaccard similarity of their sets of distinct word n-grams reaches a
threshold. All documents order their n-grams alike: rare ones first, those that many documents
share last. Similar sets then share n-grams within short prefixes of that order, so only documents
that meet in a prefix need comparing. A document whose prefix still holds frequent n-grams would
meet very many others; it gets a longer prefix, and must in return share more prefix n-grams with a
partner before the two are verified.

The work runs in these steps, none of which gathers a group of similar documents:

1. Frequent n-grams are counted: each block of rows reports its locally frequent n-grams, and any
   globally frequent one is locally frequent somewhere. The table has a proven bound and is sent to
   every task. It only affects speed, never the result.
2. Each document gives its set size, a fingerprint of its set and its prefix. Documents with equal
   sets share one node of the similarity graph.
3. Prefix n-grams meet by value. Each node is verified against one leader of the n-grams it shares,
   which joins most groups of copies with one comparison per member.
4. Each group has a pivot, and nodes that resemble it without a link join its surroundings. What sets
   them apart from the pivot tells which of them may link, so edited copies of one text meet only if
   they share edits, not because they share the text.
5. Nodes with different pivots that still share enough prefix n-grams are verified pair by pair, so no
   link is lost. Similar nodes around a pivot are first compared as one.

Before two nodes are verified on their whole sets, their sketches are compared: a bit or two per n-gram,
which rule out nearly all pairs that are not similar and never one that is. Steps that shuffle much data
take the keys in turns, so that less of it is on disk at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from .components import connected_components
from .stored import discard, sparing, stored, stored_in_turn
from .textbytes import find_words, mix, shingles_of, text_slices, windows

#: Words in an n-gram.
SHINGLE_WORDS = 5
#: Similarity of linked documents, in hundredths.
THRESHOLD = 75
#: Share of a block's documents that must hold an n-gram to call it frequent there.
FREQUENT_SHARE = 1 / 400
#: An n-gram seen less often in a block of rows is never frequent there.
LEAST_FREQUENT = 12
#: Prefix lengthenings to choose from: shared prefix n-grams asked of a partner of equal rank.
MATCHES = (1, 2, 4, 8, 16)
#: Documents of a frequent n-gram that one task should meet at most.
SALT_ROWS = 20_000
#: Turns in which a step with a large shuffle takes its keys.
TURNS = 2
#: Least number of bits in a sketch.
SKETCH_BITS = 64

#: Columns that tell how many prefix n-grams two nodes must share.
SIZES = ("a_n_shingles", "b_n_shingles", "a_matches", "b_matches")

SIGNED = "doc_id long, n_shingles long, node long, matches int, sketch binary, tokens array<struct<token:long,salt:int>>"

DIFFERING = "a long, b long, part long, n_shingles long, linked boolean, apart array<struct<token:long,early:boolean>>"


def _sets(text, size: int) -> Iterator[np.ndarray]:
    """The sorted n-gram hashes of each row of a slice."""
    words = find_words(text)
    grams = windows(words.hashes, size)
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if high - low < size:
            yield shingles_of(words.hashes[low:high], size)
            continue
        found = np.sort(grams[low : high - size + 1])
        yield found[np.concatenate(([True], found[1:] != found[:-1]))]


def _count_frequent(batches: Iterator[pa.RecordBatch], size: int, block: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Locally frequent n-grams with their document counts, per block of about ``block`` n-grams."""
    held, total, rows = [], 0, 0

    def report() -> pa.RecordBatch:
        tokens, counts = np.unique(np.concatenate(held), return_counts=True)
        often = counts >= max(LEAST_FREQUENT, FREQUENT_SHARE * rows)
        return pa.RecordBatch.from_arrays([pa.array(tokens[often].view(np.int64)), pa.array(counts[often])], ["token", "seen"])

    for batch in batches:
        for text in text_slices(batch.column(0)):
            for grams in _sets(text, size):
                held.append(grams)
                total += len(grams)
                rows += 1
            if total >= block:
                yield report()
                held, total, rows = [], 0, 0
    if held:
        yield report()


def frequent_ngrams(texts: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """N-grams that a fixed share of all documents hold, in hash order, with about how many hold them.

    At most ``average set size / FREQUENT_SHARE`` n-grams can reach the share, whatever the number
    of documents, so the table may go to the driver and to every task.
    """
    least = max(LEAST_FREQUENT, FREQUENT_SHARE * texts.count())
    counted = texts.mapInArrow(lambda batches: _count_frequent(batches, size), "token long, seen long")
    with sparing(texts.sparkSession):
        found = counted.groupBy("token").agg(F.sum("seen").alias("seen")).where(F.col("seen") >= least).toArrow()
    tokens = found["token"].to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], found["seen"].to_numpy()[order]


def _prefix(grams: np.ndarray, seen: np.ndarray, threshold: int) -> tuple[np.ndarray, int]:
    """Positions of a set's prefix, and how many n-grams an equally long partner must share in it.

    The estimated cost of asking for ``m`` matches is the partners met in the prefix, plus the
    comparison of those that can reach ``m`` of them.
    """
    size = len(grams)
    spare = size - -(-threshold * size // 100)
    order = np.lexsort((grams, seen))
    met = np.cumsum(np.maximum(seen[order], 1))
    options = [m for m in MATCHES if spare + m <= size]
    matches = min(options, key=lambda m: met[spare + m - 1] * (1 + size / m))
    return order[: spare + matches], matches


def _sketch(grams: np.ndarray) -> bytes:
    """For each of a power of two of places, at least one per n-gram, whether an odd number of n-grams falls on it."""
    bits = max(SKETCH_BITS, 1 << (len(grams) - 1).bit_length())
    odd = np.bincount((grams & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def _least_difference(a: bytes, b: bytes) -> int:
    """A lower bound of the number of n-grams that only one of two sets holds, from their sketches.

    The larger sketch is folded to the size of the other.
    """
    x, y = sorted((np.frombuffer(sketch, np.uint8) for sketch in (a, b)), key=len)
    if len(x) < len(y):
        y = np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)
    return int(np.bitwise_count(x ^ y).sum())


def _sign(batches: Iterator[pa.RecordBatch], size: int, threshold: int, frequent) -> Iterator[pa.RecordBatch]:
    """Set size, node, sketch and prefix of each document; only the first of equal sets in a task has the last two."""
    tokens, counts = frequent.value
    known: set[int] = set()
    for batch in batches:
        for text in text_slices(batch.column(1)):
            sizes, nodes, asked, sketches, lengths, prefixes, salts = [], [], [], [], [], [], []
            for grams in _sets(text, size):
                node = int(mix(np.bitwise_xor.reduce(mix(grams), keepdims=True) + np.uint64(len(grams)))[0]) if len(grams) else 0
                sizes.append(len(grams))
                nodes.append(node)
                if not len(grams) or node in known:
                    asked.append(0)
                    sketches.append(None)
                    lengths.append(0)
                    continue
                known.add(node)
                seen = np.zeros(len(grams), np.int64)
                if len(tokens):
                    at = np.minimum(np.searchsorted(tokens, grams), len(tokens) - 1)
                    seen = np.where(tokens[at] == grams, counts[at], 0)
                chosen, matches = _prefix(grams, seen, threshold)
                asked.append(matches)
                sketches.append(_sketch(grams))
                lengths.append(len(chosen))
                prefixes.append(grams[chosen])
                shares = seen[chosen] // SALT_ROWS + 1
                salts.append(np.where(shares > 1, 1 + (node >> 1) % shares, 0))
            flat = np.concatenate(prefixes) if prefixes else np.empty(0, np.uint64)
            salt = np.concatenate(salts) if salts else np.empty(0, np.int64)
            pairs = pa.StructArray.from_arrays([pa.array(flat.view(np.int64)), pa.array(salt.astype(np.int32))], ["token", "salt"])
            offsets = pa.array(np.concatenate(([0], np.cumsum(lengths))).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(text.first, len(text)),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(nodes, np.uint64).view(np.int64)),
                    pa.array(asked, pa.int32()),
                    pa.array(sketches, pa.binary()),
                    pa.ListArray.from_arrays(offsets, pairs),
                ],
                ["doc_id", "n_shingles", "node", "matches", "sketch", "tokens"],
            )


def _in_turn(key: str, turn: int) -> Column:
    """Whether a row's turn has come."""
    return F.pmod(F.xxhash64(key), F.lit(TURNS)) == turn


def shared_ngrams(signed: DataFrame, turn: int) -> DataFrame:
    """Prefix n-grams of a turn that two nodes share, a row per n-gram and node: ``token, node, n_shingles, matches``.

    A frequent n-gram is dealt over several tasks and kept without looking for its second node.
    """
    postings = signed.select("node", "n_shingles", "matches", F.inline("tokens")).where(_in_turn("token", turn)).repartition("token", "salt")
    run = Window.partitionBy("token", "salt")
    spread = postings.select("*", F.min("node").over(run).alias("least"), F.max("node").over(run).alias("most"))
    return spread.where("least <> most OR salt > 0").select("token", "node", "n_shingles", "matches").distinct()


def leader_pairs(shared: DataFrame, threshold: int) -> DataFrame:
    """Each node ``a`` with the leader ``b`` it shares most prefix n-grams with.

    The leader of an n-gram is the node that shares the largest part of its own n-grams: among
    edited copies of a text that is the one nearest to all others.
    """
    central = shared.groupBy("node").agg((F.count("*") / F.first("n_shingles")).alias("weight"))
    weighted = shared.join(central, "node")
    leaders = weighted.groupBy("token").agg(F.max(F.struct("weight", "node", "n_shingles")).alias("lead"))
    led = shared.join(leaders, "token").where("node <> lead.node").where(_sized(threshold, "n_shingles", "lead.n_shingles"))
    met = led.groupBy("node", F.col("lead.node").alias("leader")).count()
    return met.groupBy(F.col("node").alias("a")).agg(F.max_by("leader", F.struct("count", "leader")).alias("b"))


def _sized(threshold: int, a: str, b: str) -> Column:
    """Whether two set sizes allow the threshold at all."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * threshold


def _verify(batches: Iterator[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = []
        for a, b in zip(batch["grams_a"], batch["grams_b"], strict=True):
            x, y = (np.frombuffer(grams.as_buffer(), np.uint64) for grams in (a, b))
            both = np.sort(np.concatenate((x, y)))
            same = int((both[1:] == both[:-1]).sum())
            links.append(100 * same >= threshold * (len(x) + len(y) - same))
        yield batch.select(["a", "b"]).filter(pa.array(links, pa.bool_()))


def _differences(batches: Iterator[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    """For each node ``a`` and its pivot ``b``: whether they link, and the n-grams that only one of them holds (if they link, the early ones).

    Sets ``x, y`` with the differences ``X, Y`` to a pivot ``p`` differ in ``|X| + |Y| - 2 |X & Y|`` n-grams. They
    link if that is at most ``c (|x| + |y|)``, where ``c = (100 - threshold) / (100 + threshold)``. If ``x`` does not
    link with ``p``, ``|X| > c (|x| + |p|)``, so a link of ``x`` and ``y`` takes ``|X & Y| > (|Y| + c (|p| - |y|)) / 2``.
    One of those shared n-grams is then among the ``early`` ones of ``Y``: all but that many. N-grams that
    the pivot lacks come first, as few of its other copies hold them.
    """
    for batch in batches:
        links, sizes, lengths, tokens, early = [], [], [0], [np.empty(0, np.uint64)], [np.empty(0, bool)]
        for a, b in zip(batch["grams_a"], batch["grams_b"], strict=True):
            x, y = (np.frombuffer(grams.as_buffer(), np.uint64) for grams in (a, b))
            apart = np.concatenate((np.setdiff1d(x, y, assume_unique=True), np.setdiff1d(y, x, assume_unique=True)))
            linked = (100 + threshold) * len(apart) <= (100 - threshold) * (len(x) + len(y))
            first = len(apart) - ((100 + threshold) * len(apart) + (100 - threshold) * (len(y) - len(x))) // (2 * (100 + threshold))
            if linked:
                apart = apart[:first]
            links.append(linked)
            sizes.append(len(x))
            lengths.append(len(apart))
            tokens.append(apart)
            early.append(np.arange(len(apart)) < first)
        pairs = pa.StructArray.from_arrays([pa.array(np.concatenate(tokens).view(np.int64)), pa.array(np.concatenate(early))], ["token", "early"])
        apart = pa.ListArray.from_arrays(pa.array(np.cumsum(lengths).astype(np.int32)), pairs)
        columns = [batch["a"], batch["b"], batch["part"], pa.array(sizes, pa.int64()), pa.array(links, pa.bool_()), apart]
        yield pa.RecordBatch.from_arrays(columns, ["a", "b", "part", "n_shingles", "linked", "apart"])


def _likely(batches: Iterator[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = (batch[c].to_pylist() for c in ("size_a", "size_b", "sketch_a", "sketch_b"))
        # Sets of m n-grams together that differ in d of them have the similarity (m - d) / (m + d).
        may = [100 * (x + y - (d := _least_difference(a, b))) >= threshold * (x + y + d) for x, y, a, b in zip(*sides, strict=True)]
        yield batch.select(["a", "b"]).filter(pa.array(may, pa.bool_()))


def likely_pairs(nodes: DataFrame, pairs: DataFrame, threshold: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sketches allow the threshold."""
    for side in "ab":
        sketches = nodes.select(F.col("node").alias(side), F.col("n_shingles").alias(f"size_{side}"), F.col("sketch").alias(f"sketch_{side}"))
        pairs = pairs.hint("merge").join(sketches, side)
    return pairs.mapInArrow(lambda batches: _likely(batches, threshold), "a long, b long")


def compared(texts: DataFrame, nodes: DataFrame, pairs: DataFrame, size: int, compare: Callable, schema: str, name: str) -> DataFrame:
    """What ``compare`` finds in the whole sets of the pairs ``(a, b)`` of nodes, as a stored table. Deletes ``pairs``.

    All these tables grow with the documents, so none is broadcast, however few rows it has.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in text_slices(batch["text"]):
                grams = pa.array([found.tobytes() for found in _sets(text, size)], pa.binary())
                rows = batch.select(["node", "is_a", "is_b"]).slice(text.first, len(text))
                yield pa.RecordBatch.from_arrays([*rows.columns, grams], ["node", "is_a", "is_b", "grams"])

    ends = pairs.select(F.explode(F.array(*(F.struct(F.col(s).alias("node"), F.lit(s).alias("side")) for s in "ab"))).alias("end")).select("end.*")
    wanted = ends.groupBy("node").agg(F.bool_or(F.col("side") == "a").alias("is_a"), F.bool_or(F.col("side") == "b").alias("is_b"))
    holders = stored(nodes.select("node", "doc_id").join(wanted.hint("merge"), "node"), "set-holders")
    found = stored_in_turn(
        (
            texts.where(_in_turn("doc_id", turn)).join(holders.hint("merge"), "doc_id").select("node", "is_a", "is_b", "text")
            .mapInArrow(sets, "node long, is_a boolean, is_b boolean, grams binary")
            for turn in range(TURNS)
        ),
        "ngram-sets",
    )
    of_a, of_b = (found.where(f"is_{side}").select(F.col("node").alias(side), F.col("grams").alias(f"grams_{side}")) for side in "ab")
    both = (pairs.where(_in_turn("a", turn)).hint("merge").join(of_a.where(_in_turn("a", turn)), "a").hint("merge").join(of_b, "b") for turn in range(TURNS))
    results = stored_in_turn((rows.mapInArrow(compare, schema) for rows in both), name)
    for table in (found, holders, pairs):
        discard(table)
    return results


def verified(texts: DataFrame, nodes: DataFrame, pairs: DataFrame, size: int, threshold: int) -> DataFrame:
    """The pairs ``(a, b)`` of nodes whose whole sets reach the threshold, as a stored table."""
    likely = stored(likely_pairs(nodes, pairs, threshold), "likely-pairs")
    return compared(texts, nodes, likely, size, lambda batches: _verify(batches, threshold), "a long, b long", "similar-nodes")


def pivot_pairs(nodes: DataFrame, leaders: DataFrame, groups: DataFrame, threshold: int) -> DataFrame:
    """Nodes ``a`` with the pivot ``b`` of their group, or of their leader's group if they have none and resemble it.

    The pivot of a group is the node that leads most others. A node resembles it if something could link
    with both: sets of equal size that link with a third have this similarity at least. ``part`` is the group of
    ``a``, and ``open`` tells whether the pivot has nodes of several groups.
    """
    near = max(100 * (3 * threshold - 100) // (300 - threshold), 1)
    led = leaders.join(groups.select(F.col("vertex").alias("b"), "component"), "b", "left").select("a", "b", F.coalesce("component", "b").alias("part"))
    pivots = led.groupBy("part", "b").count().groupBy("part").agg(F.max_by("b", F.struct("count", "b")).alias("pivot"))
    pivots = stored(pivots, "group-pivots")
    members = groups.select(F.col("vertex").alias("a"), F.col("component").alias("part"))
    others = led.select("a", "part").join(members, "a", "left_anti").join(pivots, "part").select("a", F.col("pivot").alias("b")).where("a <> b")
    members = members.join(pivots, "part").select("a", F.col("pivot").alias("b"), "part").where("a <> b")
    pairs = stored(members.union(likely_pairs(nodes, others, near).select("a", "b", F.col("a").alias("part"))), "pivot-pairs")
    mixed = pairs.groupBy("b").agg((F.min("part") != F.max("part")).alias("open"))
    return pairs.join(mixed, "b").select("a", "b", "part", "open")


def pairs_around_pivots(around: DataFrame, threshold: int) -> DataFrame:
    """Pairs of nodes of one pivot, but of different groups, that may link, from their differences to the pivot."""

    def met(turn: int) -> DataFrame:
        rows = around.select(F.col("b").alias("pivot"), "a", "part", "n_shingles", "linked", F.inline("apart")).where(_in_turn("token", turn))
        x, y = (
            rows.where(which).select("pivot", "token", *(F.col(c).alias(f"{side}_{c}") for c in ("a", "part", "n_shingles")))
            for side, which in (("x", "NOT linked"), ("y", "early"))
        )
        pairs = x.join(y, ["pivot", "token"]).where("x_part <> y_part").where(_sized(threshold, "x_n_shingles", "y_n_shingles"))
        return pairs.select(F.least("x_a", "y_a").alias("a"), F.greatest("x_a", "y_a").alias("b")).distinct()

    return stored_in_turn((met(turn) for turn in range(TURNS)), "pairs-around-pivots")


def _meetings(rows: DataFrame, threshold: int, turn: int) -> DataFrame:
    """A row per n-gram of ``rows`` and two of its holders ``a, b`` with different pivots, if their sizes allow a link.

    A turn has all meetings of its holders ``a``.
    """
    a, b = (rows.select("token", *(F.col(c).alias(f"{side}_{c}") for c in ("node", "n_shingles", "matches", "pivot"))) for side in "ab")
    met = a.where(_in_turn("a_node", turn)).join(b, "token").where("a_node < b_node AND a_pivot <> b_pivot").where(_sized(threshold, "a_n_shingles", "b_n_shingles"))
    return met.select("token", F.col("a_node").alias("a"), F.col("b_node").alias("b"), *SIZES)


def _sharing_enough(met: DataFrame, threshold: int) -> DataFrame:
    """The pairs ``(a, b)`` that meet in enough prefix n-grams to reach the threshold.

    Of a set of ``n`` n-grams, ``ceil(threshold * n) - matches`` lie beyond its prefix. What a pair
    needs in common, less what can still match there, must match within the prefixes.
    """
    beyond = "greatest({})".format(", ".join(f"ceil({threshold} * {s}_n_shingles / 100) - {s}_matches" for s in "ab"))
    needed = f"ceil({threshold} * (a_n_shingles + b_n_shingles) / {100 + threshold})"
    return met.groupBy("a", "b", *SIZES).count().where(f"count >= {needed} - {beyond}").select("a", "b")


def crossing_pairs(shared: DataFrame, pivots: DataFrame, threshold: int) -> DataFrame:
    """Pairs of nodes with different pivots that share enough prefix n-grams to reach the threshold, as a stored table.

    ``pivots`` has ``node, pivot``; a node without a row is its own. Nodes of one pivot with equal set sizes and
    prefix rules are kin. Two nodes share no more prefix n-grams than their kin do together, so kin are compared
    first, and only nodes of kin that share enough meet one by one. A large group of copies thus meets its
    surroundings once, not once per copy.

    A pair must share as many prefix n-grams as the less demanding of the two asks. Nodes that share fewer
    than that with all others together, such as texts with a few stock phrases, meet nobody.
    """
    grouped = shared.join(pivots, "node", "left").withColumn("pivot", F.coalesce("pivot", "node"))
    # The largest holder that asks for less than others may; it only matters to nodes that it is large enough for.
    lenient = F.max(F.when(F.col("matches") < max(MATCHES), F.col("n_shingles")).otherwise(0))
    mixed = grouped.groupBy("token").agg(F.min("pivot").alias("least"), F.max("pivot").alias("most"), F.min("matches").alias("asked"), lenient.alias("lenient"))
    asked = F.expr(f"if(lenient * 100 >= n_shingles * {threshold}, asked, matches)").alias("asked")
    held = stored(grouped.join(mixed.where("least <> most"), "token").select(*grouped.columns, asked), "held-ngrams")
    able = held.groupBy("node").agg((F.count("*") >= F.min("asked")).alias("able")).where("able").select("node")
    rows = held.join(able.hint("merge"), "node").withColumn("kin", F.xxhash64("pivot", "n_shingles", "matches")).drop("asked")
    rows = stored(rows, "mixed-ngrams")
    discard(held)

    kin = stored(rows.select("token", F.col("kin").alias("node"), "n_shingles", "matches", "pivot").distinct(), "kin-ngrams")
    close = stored_in_turn((_sharing_enough(_meetings(kin, threshold, turn), threshold) for turn in range(TURNS)), "close-kin")

    def of_close_kin(turn: int) -> DataFrame:
        met = _meetings(kin, threshold, turn).join(close.where(_in_turn("a", turn)), ["a", "b"], "left_semi")
        met = met.withColumnsRenamed({"a": "a_kin", "b": "b_kin"})
        for side in "ab":
            met = met.join(rows.select("token", F.col("kin").alias(f"{side}_kin"), F.col("node").alias(side)), ["token", f"{side}_kin"])
        return _sharing_enough(met, threshold)

    pairs = stored_in_turn((of_close_kin(turn) for turn in range(TURNS)), "crossing-pairs")
    for table in (rows, kin, close):
        discard(table)
    return pairs


def similar_documents(docs: DataFrame, size: int = SHINGLE_WORDS, threshold: int = THRESHOLD) -> DataFrame:
    """Group documents that link, directly or through others: ``doc_id, n_shingles, component_id``.

    ``docs`` needs an integer ``doc_id`` and a ``text``; other columns are ignored. Words are split
    at ASCII white space and compared with A-Z in lower case. A text with fewer words than an n-gram
    counts as one n-gram; a null or blank text has none, links with nothing and is its own group.
    ``component_id`` is the smallest ``doc_id`` of the group. A row without ``doc_id`` joins a group
    only as an exact copy. Repeated rows stay, each with the same result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_ngrams(texts.select("text"), size))
    signed = stored(texts.mapInArrow(lambda batches: _sign(batches, size, threshold, frequent), SIGNED), "ngram-prefixes")
    shared = stored_in_turn((shared_ngrams(signed.where("matches > 0"), turn) for turn in range(TURNS)), "shared-ngrams")
    members = stored(signed.select("doc_id", "n_shingles", "node"), "document-nodes")
    firsts = signed.where("matches > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    nodes = stored(firsts, "nodes")
    discard(signed)

    leaders = stored(leader_pairs(shared, threshold), "leader-pairs")
    links = verified(texts, nodes, leaders, size, threshold)
    groups = connected_components(links)
    pivots = stored(pivot_pairs(nodes, leaders, groups, threshold), "pivots")
    discard(leaders)
    mixed = stored(pivots.where("open").select("a", "b", "part"), "mixed-pivots")
    around = compared(texts, nodes, mixed, size, lambda batches: _differences(batches, threshold), DIFFERING, "around-pivots")
    links = links.union(around.where("linked").select("a", "b"))
    crossing = crossing_pairs(shared, pivots.select(F.col("a").alias("node"), F.col("b").alias("pivot")), threshold)
    discard(shared)
    discard(pivots)
    open_pairs = crossing.union(pairs_around_pivots(around, threshold))
    if not open_pairs.isEmpty():
        links = links.union(verified(texts, nodes, open_pairs, size, threshold))
    groups = connected_components(links).withColumnRenamed("vertex", "node")
    for table in (nodes, open_pairs, around):
        discard(table)

    members = members.join(groups, "node", "left")
    members = stored(members.withColumn("part", F.coalesce("component", "node")).select("doc_id", "n_shingles", "part"), "group-members")
    heads = stored(members.where("n_shingles > 0").groupBy("part").agg(F.min("doc_id").alias("head")), "group-heads")
    full = members.where("n_shingles > 0").join(heads, "part").select("doc_id", "n_shingles", F.col("head").alias("component_id"))
    return full.union(members.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
