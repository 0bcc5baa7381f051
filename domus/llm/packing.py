"""Packing of texts into training sequences of several permitted lengths with little padding."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTHS = (512, 1024, 2048, 4096, 8192)
#: Texts packed together. More would save next to nothing: a group leaves at most a few sequences half full.
GROUP_TEXTS = 20_000


def token_count(text: str):
    """A tokenizer-free length: words, numbers and signs each count as one token; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[\p{L}\p{M}]+|\p{N}+|[^\p{L}\p{M}\p{N}\s]")), F.lit(0)).cast("long")


def sequence_cost(length: int) -> float:
    """Relative cost of training on one sequence: linear layers, attention over its square, and a fixed part."""
    return 64 + length + length * length / 65_536


def _fill(sizes: list[int], opened: int, lengths: Sequence[int]) -> tuple[list[int], list[int], list[int], float]:
    """Best fit, longest first, opening sequences of length `opened`, or the least that a longer piece needs.

    Returns each piece's bin and offset, each bin's final length and the total
    cost. `free` has bit s set while some bin has exactly s tokens left, so the
    tightest bin for a piece is the lowest bit from the piece's size up.
    """
    free, by_room = 0, {}
    filled: list[int] = []
    bins, offsets = [], []
    for size in sizes:
        tight = free >> size
        if tight:
            room = size + (tight & -tight).bit_length() - 1
            bin_id = by_room[room].pop()
            if not by_room[room]:
                free &= ~(1 << room)
        else:
            bin_id, room = len(filled), max(opened, lengths[bisect_left(lengths, size)])
            filled.append(0)
        bins.append(bin_id)
        offsets.append(filled[bin_id])
        filled[bin_id] += size
        if left := room - size:
            by_room.setdefault(left, []).append(bin_id)
            free |= 1 << left
    final = [lengths[bisect_left(lengths, used)] for used in filled]
    return bins, offsets, final, sum(map(sequence_cost, final))


def _choose(sizes: list[int], lengths: Sequence[int]) -> tuple[list[int], list[int], list[int], float]:
    """One sequence after another, each of the length that costs least per token with the pieces still to be placed.

    A sequence takes the longest piece left, then the longest that fits as long
    as one does. `left` has bit s set while a piece of s tokens waits. Returns the same as `_fill`.
    """
    waiting: dict[int, list[int]] = {}
    for piece in reversed(range(len(sizes))):
        waiting.setdefault(sizes[piece], []).append(piece)
    left = sum(1 << size for size in waiting)
    bins, offsets, final = [0] * len(sizes), [0] * len(sizes), []
    while left:
        longest, best = left.bit_length() - 1, None
        for length in lengths[bisect_left(lengths, longest):]:
            taken, room, open_sizes, last, times = [], length, left, 0, 0
            while room and (fits := open_sizes & ((2 << room) - 1)):
                size = fits.bit_length() - 1
                times = times + 1 if size == last else 1
                last = size
                taken.append(size)
                room -= size
                if times == len(waiting[size]):
                    open_sizes ^= 1 << size
            used = length - room
            fitted = lengths[bisect_left(lengths, used)]
            if best is None or sequence_cost(fitted) / used < best[0]:
                best = (sequence_cost(fitted) / used, fitted, taken)
            if not open_sizes:
                break
        _, fitted, taken = best
        start = 0
        for size in taken:
            piece = waiting[size].pop()
            bins[piece], offsets[piece] = len(final), start
            start += size
            if not waiting[size]:
                left ^= 1 << size
        final.append(fitted)
    return bins, offsets, final, sum(map(sequence_cost, final))


def pack_sizes(sizes: list[int], lengths: Sequence[int] = LENGTHS) -> tuple[list[int], list[int], list[int]]:
    """Bin, offset and final bin length of each piece, for sizes in falling order.

    The length is chosen anew for each sequence; opening one permitted length
    throughout is tried too, with each bin then cut down to the least length
    that holds its contents. The cheapest outcome stays.
    """
    outcomes = [_choose(sizes, lengths), *(_fill(sizes, opened, lengths) for opened in lengths)]
    bins, offsets, final, _ = min(outcomes, key=lambda packed: packed[3])
    return bins, offsets, [final[b] for b in bins]


def pack(texts: DataFrame, key: str, tokens: str, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Assign every text to a place in a training sequence.

    Returns `key`, `piece` (from 0), `piece_start` and `n_tokens` (the tokens of
    the text that the piece holds), `sequence` (id), `sequence_start` and
    `sequence_length`. A text longer than the longest permitted length is cut
    into full sequences and a rest. Texts with no tokens or null ones take no
    room: one row with null sequence columns. Rows that repeat are packed each
    on their own.
    """
    lengths = sorted(lengths)
    longest = lengths[-1]
    groups = max(1, -(-texts.count() // GROUP_TEXTS))
    # Rows of one key are told apart by their place in the input, which is the same when a task runs again.
    sized = texts.select(F.col(key).alias("key"), F.greatest(F.coalesce(F.col(tokens).cast("long"), F.lit(0)), F.lit(0)).alias("size"),
                         F.monotonically_increasing_id().alias("copy"))
    pieces = sized.select("key", "size", "copy", F.explode(F.expr(f"sequence(0, greatest(0, (size - 1) div {longest}))")).alias("piece")).select(
        "key", F.col("piece").cast("int").alias("piece"), (F.col("piece") * longest).alias("piece_start"),
        F.least(F.lit(longest), F.col("size") - F.col("piece") * longest).alias("n_tokens"), "copy")
    shape = "key {}, piece int, piece_start long, n_tokens long, sequence string, sequence_start long, sequence_length long".format(
        sized.schema["key"].dataType.simpleString())

    def pack_group(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["n_tokens", "key", "piece"], ascending=[False, True, True], kind="stable")
        bins, offsets, final = pack_sizes(rows["n_tokens"].tolist(), lengths)
        return rows.drop(columns="group").assign(sequence=[f"{group[0]}-{b}" for b in bins], sequence_start=offsets, sequence_length=final)

    # A full piece needs no company, and an empty one no room.
    full, empty = F.col("n_tokens") == longest, F.col("n_tokens") <= 0
    alone = pieces.where(full | empty).select(
        "*", F.when(full, F.concat_ws("-", F.lit("full"), F.col("key").cast("string"), "piece", "copy")).alias("sequence"),
        F.when(full, F.lit(0)).cast("long").alias("sequence_start"), F.when(full, F.lit(longest)).cast("long").alias("sequence_length")).drop("copy")
    shared = pieces.where(~full & ~empty).drop("copy").withColumn("group", F.pmod(F.xxhash64("key", "piece"), F.lit(groups)))
    return shared.groupBy("group").applyInPandas(pack_group, shape).unionByName(alone).withColumnRenamed("key", key)
