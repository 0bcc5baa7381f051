"""Removal of long passages that an earlier text has already, byte by byte.

A byte goes if it lies in a string of `LENGTH` bytes that also starts in a text
with a smaller id. Strings are dealt to shards by the least hash among their
short grams, which equal strings have in common, so that neighbouring strings
mostly travel together as one segment. Grams that very many texts have come
last in this order, or else a common phrase would bring all its surroundings
to one shard. A first pass sends these hashes alone
and finds out which occur in several texts; only their segments follow. Each
shard sorts its segments' suffixes by Larsson-Sadakane refinement, reads equal
strings off the common prefixes of neighbours, and merges with the other shards
of its bucket by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domus.llm.strings import mix, runs, slices, utf8
from domus.session import materialize

LENGTH = 50
#: Bytes of the grams whose least hash picks the shard.
GRAM = 16
#: Bytes that one suffix array holds.
SHARD_BYTES = 2 << 20
#: Buckets for each shuffle partition; a task holds one at a time.
BUCKETS = 3
#: Bytes of text for each bucket; more texts take more buckets.
BUCKET_BYTES = 8 << 20
#: Grams are common if this share of texts has them, by about so many texts. Their hashes are told apart by this many bits.
COMMON_SHARE, COMMON_TEXTS, COMMON_BITS = 0.01, 4000, 22
#: Strings whose removal a task decides at a time.
STRINGS = 1 << 22
#: Bytes of text that a task deals out at a time.
SENT_BYTES = 4 << 20

#: The span of a text that is gone as a whole.
_WHOLE = np.array([0, np.iinfo(np.int64).max]).tobytes()
_BASE = 0x9E3779B97F4A7C15


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the `GRAM` bytes from each place on, built up by joining hashes of 1, 2, 4, 8 and 16 bytes."""
    joined, reach = None, 0
    part, size = data.astype(np.uint64) + np.uint64(1), 1
    rest = GRAM
    while rest:
        if rest & 1:
            if joined is None:
                joined = part
            else:
                n = len(part) - reach
                joined = joined[:n] * np.uint64(pow(_BASE, size, 1 << 64)) + part[reach : reach + n]
            reach += size
        rest >>= 1
        if rest:
            part = part[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + part[size:]
            size *= 2
    return mix(joined)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64((1 << COMMON_BITS) - 1)).astype(np.int64)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each slot of gram hashes occurs."""
    for batch in batches:
        for part in slices(batch, "text"):
            data, offsets = utf8(part.column("text"))
            if len(data) < GRAM:
                continue
            slots = _slots(_gram_hashes(data))
            text = np.searchsorted(offsets, np.arange(len(slots)), side="right") - 1
            slot, n = np.unique(np.unique((text << COMMON_BITS) | slots) & ((1 << COMMON_BITS) - 1), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(n)], names=["slot", "n"])


def common_grams(texts: DataFrame, n_texts: int) -> bytes:
    """A bit for each slot of gram hashes that many texts have.

    About `COMMON_TEXTS` texts are counted. Which grams are found only decides
    where strings are compared, and never whether.
    """
    chosen = texts.where(F.pmod(F.xxhash64("id"), F.lit(max(1, n_texts // COMMON_TEXTS))) == 0)
    least = max(2, int(COMMON_SHARE * min(n_texts, COMMON_TEXTS)))
    found = chosen.select("text").mapInArrow(_count_grams, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    # Long texts fill many slots by chance. The most frequent ones stand for all then.
    top = found.where(F.col("n") >= least).orderBy(F.desc("n"), "slot").limit(1 << (COMMON_BITS - 6)).collect()
    common = np.zeros(1 << COMMON_BITS, bool)
    common[[row["slot"] for row in top]] = True
    return np.packbits(common).tobytes()


def segments(data: np.ndarray, offsets: np.ndarray, common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with the same least gram hash: text, first and last start within `data`, hash.

    Hashes in the slots that `common` marks come after all others.
    """
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none.astype(np.uint64)
    least, width, wanted = _gram_hashes(data), 1, LENGTH - GRAM + 1
    if common is not None:
        least = (least >> np.uint64(1)) | (common[_slots(least)].astype(np.uint64) << np.uint64(63))
    while 2 * width <= wanted:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if wanted > width:
        least = np.minimum(least[: width - wanted], least[wanted - width :])
    room = np.diff(offsets)
    texts = np.flatnonzero(room >= LENGTH)
    change = np.concatenate([[True], least[1:] != least[:-1]])
    change[offsets[texts]] = True
    # A string must not run into the next text.
    past = offsets[texts + 1] - LENGTH + 1
    change[past[past < len(least)]] = True
    first = np.flatnonzero(change)
    last = np.append(first[1:], len(least)) - 1
    text = np.searchsorted(offsets, first, side="right") - 1
    inside = first + LENGTH <= offsets[text + 1]
    return text[inside], first[inside], last[inside], least[first[inside]]


def _codes(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each hash, and a code that holds the bucket and 32 further bits."""
    bucket = ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    return bucket, (bucket << 32) | (hashes & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _dealt(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket with the places at which it stands."""
    order = np.argsort(bucket, kind="stable")
    begins = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    for start, end in zip(begins, [*begins[1:], len(order)]):
        yield int(bucket[order[start]]), order[start:end]


def _marks(common: bytes) -> np.ndarray:
    return np.unpackbits(np.frombuffer(common, np.uint8)).view(bool)


def _send_hashes(batches: Iterator[pa.RecordBatch], buckets: int, common: bytes) -> Iterator[pa.RecordBatch]:
    marks = _marks(common)
    for batch in batches:
        ids, copies = batch.column("id").to_numpy(), batch.column("copy").to_numpy()
        seen, first = [], 0
        for part in slices(batch, "text"):
            text, _, _, hashes = segments(*utf8(part.column("text")), marks)
            seen.append((ids[first + text], copies[first + text], hashes))
            first += part.num_rows
        if not seen:
            continue
        owner, copy, hashes = (np.concatenate(column) for column in zip(*seen))
        bucket, codes = _codes(hashes, buckets)
        rows = [(b, codes[at].astype(np.uint32).tobytes(), owner[at].tobytes(), copy[at].tobytes()) for b, at in _dealt(bucket)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["bucket", "codes", "owners", "copies"])


def _shared_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text the codes that another text has too, as far as they lie in one bucket.

    Copies of a whole text have the same codes and meet in every bucket of
    theirs. Only the first is compared further; the others get an empty value.
    """
    for rows in runs(batches, ["bucket"]):
        codes = np.frombuffer(b"".join(rows.column("codes").to_pylist()), np.uint32)
        owners, copies = (np.frombuffer(b"".join(rows.column(c).to_pylist()), np.int64) for c in ("owners", "copies"))
        same, which = np.unique(copies, return_inverse=True)
        least = np.full(len(same), np.iinfo(np.int64).max)
        np.minimum.at(least, which, owners)
        later = np.unique(owners[owners != least[which]])
        if len(later):
            yield pa.RecordBatch.from_arrays([pa.array(later), pa.array([b""] * len(later))], names=["id", "codes"])
        own = owners == least[which]
        codes, owners = codes[own], owners[own]
        order = np.argsort(codes, kind="stable")
        codes, owners = codes[order], owners[order]
        begins = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
        shared = np.repeat(np.minimum.reduceat(owners, begins) != np.maximum.reduceat(owners, begins), np.diff(begins, append=len(codes)))
        owners, codes = owners[shared], codes[shared].astype(np.int64) | (rows.column("bucket")[0].as_py() << 32)
        yield from _by_owner(owners, [codes], ["id", "codes"])


def _by_owner(owners: np.ndarray, values: list[np.ndarray], names: list[str]) -> Iterator[pa.RecordBatch]:
    """One row for each owner with its values as binary columns."""
    order = np.argsort(owners, kind="stable")
    owners = owners[order]
    begins = np.flatnonzero(np.concatenate([[True], owners[1:] != owners[:-1]])) if len(owners) else np.zeros(0, np.int64)
    if len(begins):
        columns = []
        for value in values:
            offsets = (np.append(begins, len(owners)) * value.itemsize).astype(np.int32)
            columns.append(pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(value[order])]))
        yield pa.RecordBatch.from_arrays([pa.array(owners[begins]), *columns], names=names)


def _send_segments(batches: Iterator[pa.RecordBatch], buckets: int, common: bytes) -> Iterator[pa.RecordBatch]:
    marks = _marks(common)
    for batch in batches:
        for part in slices(batch, "text", SENT_BYTES):
            data, offsets = utf8(part.column("text"))
            text, first, last, hashes = segments(data, offsets, marks)
            bucket, codes = _codes(hashes, buckets)
            wanted = np.frombuffer(b"".join(blob for blobs in part.column("codes").to_pylist() for blob in blobs), np.int64)
            keep = np.flatnonzero(np.isin(codes, wanted))
            ids, rows = part.column("id").to_numpy(), []
            for b, at in _dealt(bucket[keep]):
                at = keep[at]
                sizes = last[at] - first[at] + LENGTH
                ends = np.cumsum(sizes)
                places = np.repeat(first[at] - ends + sizes, sizes) + np.arange(ends[-1])
                rows.append((b, data[places].tobytes(), ids[text[at]].tobytes(), (first[at] - offsets[text[at]]).tobytes(), sizes.tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["bucket", "data", "owners", "starts", "sizes"])


def suffix_order(data: np.ndarray) -> np.ndarray:
    """The places of `data` in the order of the suffixes that start there.

    Larsson-Sadakane: places are sorted by their first 7 bytes; as long as some
    are tied, ties are sorted by the rank of what follows, which doubles the
    depth each time and leaves alone what is sorted already.
    """
    n, depth = len(data), 7
    padded = np.concatenate([data.astype(np.uint64) + np.uint64(1), np.zeros(depth, np.uint64)])
    keys = np.zeros(n, np.uint64)
    for k in range(depth):
        keys = (keys << np.uint64(9)) | padded[k : n + k]
    order = np.argsort(keys)
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    open_, keys = np.arange(n), keys[order]
    while len(open_):
        fresh = np.concatenate([[True], keys[1:] != keys[:-1]])
        group = np.maximum.accumulate(np.where(fresh, open_, 0))
        rank[order[open_]] = group
        tied = ~fresh
        tied[:-1] |= tied[1:]
        open_, group = open_[tied], group[tied]
        places = order[open_]
        keys = group * (n + 2) + rank[np.minimum(places + depth, n)] + 1
        turn = np.argsort(keys)
        order[open_], keys = places[turn], keys[turn]
        depth *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Bytes, `most` at most, that each suffix in `order` shares with the one before it.

    Kasai: the suffix from the next place on shares one byte less with its
    neighbour at least. Where the bytes before both differ, the count is taken
    anew; elsewhere it is exactly one less than at the place before.
    """
    n = len(data)
    before = np.empty(n, np.int64)
    before[order[1:]], before[order[:1]] = order[:-1], -1
    places = np.arange(n)
    anew = (before <= 0) | (places == 0)
    anew[~anew] = data[places[~anew] - 1] != data[before[~anew] - 1]
    left = np.flatnonzero(anew & (before >= 0))
    shared = np.zeros(n, np.int64)
    # Eight bytes at a time, the first of them lowest.
    padded, words = np.concatenate([data, np.zeros(8, np.uint8)]), np.zeros(n + 1, np.uint64)
    for k in range(8):
        words |= padded[k : n + 1 + k].astype(np.uint64) << np.uint64(8 * k)
    at, other = left, before[left]
    while len(left):
        differ = words[at] ^ words[other]
        same = np.bitwise_count((differ & -differ) - np.uint64(1)).astype(np.int64) >> 3
        room = n - np.maximum(at, other)
        shared[left] += np.minimum(same, room)
        on = (same == 8) & (room > 8)
        left, at, other = left[on], at[on] + 8, other[on] + 8
    runs_from = np.maximum.accumulate(np.where(anew, places, 0))
    return np.minimum(shared[runs_from] - (places - runs_from), most)[order]


def _first_owners(data: np.ndarray, starts: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct strings at `starts` in order, the least owner of each, and which string stands at each start."""
    order = suffix_order(data)
    fresh = common_prefixes(data, order, LENGTH) < LENGTH
    group = np.empty(len(data), np.int64)
    group[order] = np.cumsum(fresh)
    _, first, which = np.unique(group[starts], return_index=True, return_inverse=True)
    least = np.full(len(first), np.iinfo(np.int64).max)
    np.minimum.at(least, which, owners)
    strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[starts[first]]
    return np.ascontiguousarray(strings).view(f"S{LENGTH}").ravel(), least, which


def merge(known: tuple[np.ndarray, np.ndarray], strings: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge two ordered lists of strings and their least owners by binary search."""
    if not len(known[0]):
        return strings, least
    place = np.searchsorted(known[0], strings)
    found = known[0][np.minimum(place, len(known[0]) - 1)] == strings
    known[1][place[found]] = np.minimum(known[1][place[found]], least[found])
    return np.insert(known[0], place[~found], strings[~found]), np.insert(known[1], place[~found], least[~found])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text the spans of starts whose strings a text with a smaller id has too."""
    for rows in runs(batches, ["bucket"]):
        texts = b"".join(rows.column("data").to_pylist())
        owners, starts, sizes = (np.frombuffer(b"".join(rows.column(c).to_pylist()), np.int64) for c in ("owners", "starts", "sizes"))
        ends = np.cumsum(sizes)
        # Equal segments are sorted once, for the least of their owners.
        number: dict[bytes, int] = {}
        kind = np.array([number.setdefault(texts[end - size : end], len(number)) for end, size in zip(ends.tolist(), sizes.tolist())])
        least_owner = np.full(len(number), np.iinfo(np.int64).max)
        np.minimum.at(least_owner, kind, owners)
        distinct = list(number)
        lengths = np.array([len(s) for s in distinct])
        shard = np.cumsum(lengths) // SHARD_BYTES
        known, looked_up = (np.zeros(0, f"S{LENGTH}"), np.zeros(0, np.int64)), []
        for s in np.unique(shard):
            a, b = np.searchsorted(shard, [s, s + 1])
            count = lengths[a:b] - LENGTH + 1
            base = np.cumsum(lengths[a:b]) - lengths[a:b]
            at = np.repeat(base - np.cumsum(count) + count, count) + np.arange(count.sum())
            strings, least, which = _first_owners(np.frombuffer(b"".join(distinct[a:b]), np.uint8), at, np.repeat(least_owner[a:b], count))
            known = merge(known, strings, least)
            looked_up.append((strings, which))
        least = np.concatenate([known[1][np.searchsorted(known[0], strings)][which] for strings, which in looked_up])
        count = lengths - LENGTH + 1
        base = np.cumsum(count) - count
        # Back to every segment with its own owner, some at a time.
        block, found = np.cumsum(count[kind]) // STRINGS, []
        for a, b in zip(*np.searchsorted(block, [np.unique(block), np.unique(block) + 1])):
            own = count[kind[a:b]]
            step = np.arange(own.sum()) - np.repeat(np.cumsum(own) - own, own)
            gone = least[np.repeat(base[kind[a:b]], own) + step] < np.repeat(owners[a:b], own)
            edge = gone & ~(np.concatenate([[False], gone[:-1]]) & (step > 0))
            stop = gone & ~(np.concatenate([gone[1:], [False]]) & np.concatenate([step[1:] > 0, [False]]))
            start = np.repeat(starts[a:b], own) + step
            found.append((np.repeat(owners[a:b], own)[edge], np.stack([start[edge], start[stop] + LENGTH], axis=1).view("V16").ravel()))
        owned, spans = (np.concatenate(column) for column in zip(*found))
        yield from _by_owner(owned, [spans], ["id", "spans"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's spans as they join, and what is left of its bytes."""
    for batch in batches:
        rows = []
        for key, text, blobs in zip(*(column.to_pylist() for column in batch.columns)):
            data = (text or "").encode()
            if not blobs:
                rows.append((key, len(data), [], data))
                continue
            spans = np.frombuffer(b"".join(blobs), np.int64).reshape(-1, 2)
            spans = np.minimum(spans[np.argsort(spans[:, 0])], len(data))
            reach = np.maximum.accumulate(spans[:, 1])
            fresh = np.concatenate([[True], spans[1:, 0] > reach[:-1]])
            starts, ends = spans[fresh, 0].tolist(), reach[np.append(np.flatnonzero(fresh)[1:], len(spans)) - 1].tolist()
            rows.append((key, len(data), [{"start": a, "end": b} for a, b in zip(starts, ends)],
                         b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)]))))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), (
                pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary()))], names=["id", "n_bytes", "spans", "kept"])


def cut_repeats(texts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove from every text the passages of `LENGTH` bytes or more that texts with smaller keys have.

    Returns `key` (a whole number, unique), `n_bytes` of the text in UTF-8, the
    removed `spans` (`start`, `end` in bytes, apart from each other) and `kept`,
    the other bytes end to end; a cut may part a character. Null texts are empty.
    Texts are compared as given: what was removed from one still counts for others.
    """
    # A task holds one bucket at a time, so their number follows the bytes to compare.
    n_texts, n_bytes = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(BUCKETS * partitions, n_bytes // BUCKET_BYTES)
    rows = texts.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    common = common_grams(rows, n_texts)

    def by_bucket(dealt: DataFrame) -> DataFrame:
        # In turn and not by hash, so that no task gets many buckets by chance.
        return dealt.repartitionById(partitions, F.pmod("bucket", F.lit(partitions)).cast("int")).sortWithinPartitions("bucket")

    hashes = rows.withColumn("copy", F.xxhash64("text", F.length("text"), F.md5("text"))).mapInArrow(
        lambda batches: _send_hashes(batches, buckets, common), "bucket long, codes binary, owners binary, copies binary")
    shared = materialize(by_bucket(hashes).mapInArrow(_shared_codes, "id long, codes binary"), "shared")
    wanted = rows.hint("merge").join(shared.where(F.length("codes") > 0).groupBy("id").agg(F.collect_list("codes").alias("codes")), "id")
    sent = wanted.select("id", "text", "codes").mapInArrow(
        lambda batches: _send_segments(batches, buckets, common), "bucket long, data binary, owners binary, starts binary, sizes binary")
    repeated = materialize(by_bucket(sent).mapInArrow(_repeated, "id long, spans binary"), "repeats")
    copies = shared.where(F.length("codes") == 0).select("id", F.lit(bytearray(_WHOLE)).alias("spans")).distinct()
    spans = repeated.unionByName(copies).groupBy("id").agg(F.collect_list("spans").alias("spans"))
    cut = rows.hint("merge").join(spans, "id", "left").select("id", "text", "spans")
    return cut.mapInArrow(_cut, "id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary").withColumnRenamed("id", key)
