"""Benchmark questions found in texts, also with their numbers, names or units exchanged.

Texts and questions are brought to a template form in which numbers, names and
units are typed placeholders. The template windows of questions and texts, taken
at every position of both, meet in a hash join, so that a question counts the
same wherever it stands and wherever its words were changed. A question of fewer
than five words is one window of its own length. Texts that can't share a window
with any question leave before: any five words hold four that begin at an odd
place, so a text's parts of four words at every second place tell.
Windows that lie on one diagonal, the same distance apart in text and
question, are counted together. Where placeholders differ, each value of the
question must stand for one value of the text and the other way round: then
the question was re-parameterised. Otherwise the windows only look alike.

Names are told by their capitals, which a copy in other letter case lacks or has
everywhere. So a window with names is also sent with the names as plain words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domus.session import materialize

WINDOW = 5
#: A question of as many words has room for a full window on both sides of a changed word.
SURE_LENGTH = 2 * WINDOW - 1
#: Windows of questions that may be sent to every executor; 16 bytes each. More are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000

_PAIRS = "array<struct<_words:string,words:string>>"
#: What parts words: white space and signs, but for those of the marks.
_GAPS = r"""[\s!"$-/;-@\[-`{-~«»“”„…–—]+"""
_UNITS = (r"%|°c|°f|€|\$|£|mm|cm|m|km|mg|g|kg|t|ml|l|s|ms|min|h|hours?|minutes?|seconds?|days?|weeks?|months?|years?|"
          r"met(?:er|re)s?|kilomet(?:er|re)s?|miles?|feet|inch(?:es)?|grams?|kilograms?|pounds?|lit(?:er|re)s?|dollars?|euros?|cents?|percent")


def _marked(text: str) -> Column:
    """The text in lower case; names, numbers and the units after them carry the marks #p:, #n: and #u:.

    A name is a capitalised word that follows a word or a comma, so that the
    first word of a sentence is none; nor is a unit after a number. Each part of
    a number with signs inside, such as 1.5, is a number. Letters such as ß that
    capitals spell otherwise are brought to one form.
    """
    plain = F.regexp_replace(F.coalesce(F.col(text), F.lit("")),
                             r" (?<=[\p{L}\p{N},] )(?=\p{Lu})(?!(?<=\d )(?i:" + _UNITS + r")(?![\p{L}\p{N}]))", " #p:")
    return F.lower(F.upper(F.regexp_replace(
        plain, r"(\d(?<![\p{L}\p{N}]\d)\d*+)(?:\s?((?i:" + _UNITS + r"))(?![\p{L}\p{N}]))?", " #n:$1 #u:$2 ")))


def _templates(texts: DataFrame, key: str, text: str) -> DataFrame:
    """The `words` of each text with their marks, its `template`, and the `plain` one in which names are plain words."""
    words = F.array_remove(F.array_remove(F.split("marked", _GAPS), ""), "#u:")
    filled = F.transform("words", lambda word: F.when(word.startswith("#"), F.left(word, F.lit(3))).otherwise(word))
    unnamed = F.transform("words", lambda word: F.when(word.startswith("#p:"), F.substring(word, 4, 1_000_000_000))
                          .when(word.startswith("#"), F.left(word, F.lit(3))).otherwise(word))
    return (
        texts.select(F.col(key), _marked(text).alias("marked"))
        .select(key, words.alias("words"), F.contains("marked", F.lit("#")).alias("slots"), F.contains("marked", F.lit("#p:")).alias("names"))
        .select(key, "words", "slots", "names", F.when(F.col("slots"), filled).otherwise(F.col("words")).alias("template"),
                F.when(F.col("names"), unnamed).when(F.col("slots"), filled).otherwise(F.col("words")).alias("plain"))
    )


def _parts(texts: DataFrame, key: str, text: str, kinds: Sequence[tuple[int, int]]) -> DataFrame:
    """Hashes of the templates' parts of each size and step in `kinds`; a text of fewer words is one part."""
    def cut(form: str) -> str:
        return ", ".join(f"transform(sequence(1, greatest(1, size(words) - {size - 1}), {step}), i -> xxhash64(slice({form}, i, {size})))"
                         for size, step in kinds)

    hashes = F.expr(f"if(names, concat({cut('plain')}, {cut('template')}), concat({cut('plain')}))")
    return _templates(texts, key, text).select(key, F.explode(hashes).alias("part"))


def _windows(texts: DataFrame, key: str, text: str, sizes: Sequence[int]) -> DataFrame:
    """Each window's place, the hash of its template and, for texts with any placeholder, its marked words.

    Windows of all `sizes` start at every word; a shorter text is one window.
    A window with names has a second row, with the hash of the template in which names are plain words.
    Placeholders alone say nothing in a window of fewer than five words, so there values count as they are.
    """
    split = _templates(texts, key, text)

    def cut(size: int) -> str:
        def bare(form: str) -> str:
            few = "true" if size < WINDOW else f"size(words) < {WINDOW}"
            return f"{few} and slots and forall(slice({form}, i, {size}), word -> startswith(word, '#'))"

        return (f"transform(sequence(1, greatest(1, size(words) - {size - 1})), i -> struct(i as at,"
                f" xxhash64(if({bare('plain')}, slice(words, i, {size}), slice(plain, i, {size}))) as plain,"
                f" if(names and not ({bare('template')}), xxhash64(slice(template, i, {size})), null) as named,"
                f" if(slots, slice(words, i, {size}), null) as words))")

    windows = split.select(key, F.size("words").alias("length"), F.explode(F.expr(
        f"concat({', '.join(map(cut, sizes))})")).alias("w")).select(key, "length", "w.*")
    hashes = F.when(F.col("named") != F.col("plain"), F.array("plain", "named")).otherwise(F.array("plain"))
    return windows.select(key, "length", "at", F.explode(hashes).alias("hash"), "words")


def _lined_up(met: DataFrame) -> DataFrame:
    """Windows that text and question have in common, by diagonal, where values stand for each other one to one."""
    pairs = F.filter(F.arrays_zip("_words", "words"), lambda pair: pair["_words"].startswith("#"))
    # Opposite a question's name, a word without a mark is that name in another letter case.
    pairs = F.transform(pairs, lambda pair: F.struct(pair["_words"].alias("_words"), F.when(
        pair["words"].startswith("#"), pair["words"]).otherwise(F.concat(F.lit("#p:"), pair["words"])).alias("words")))
    slots = F.flatten(F.collect_set(F.coalesce(pairs, F.array().cast(_PAIRS))))
    one_to_one = (F.size("slots") == F.size(F.array_distinct("slots._words"))) & (F.size("slots") == F.size(F.array_distinct("slots.words")))
    return met.groupBy("_text", "_item", (F.col("at") - F.col("_at")).alias("shift")).agg(
        F.countDistinct("at").alias("n"), F.first("_length").alias("_length"), F.array_distinct(slots).alias("slots")).where(one_to_one)


def find_leaks(texts: DataFrame, questions: DataFrame, key: str = "doc_id", question_key: str = "item_id", text: str = "text",
               min_share: float = 0.6) -> DataFrame:
    """Questions that stand in texts: `key`, `question_key`, `share`, `reparameterised`.

    `share` is the part of the question's windows that the text holds (0 to 1,
    at least `min_share`), wherever it stands in the text. `reparameterised`
    tells that numbers, names or units were exchanged throughout. Questions or
    texts that are null or have no words match nothing, nor do those without a
    key. Repeated rows give one result.
    """
    questions = questions.where(F.col(text).rlike(r"[\p{L}\p{N}]"))
    asked = _windows(questions, question_key, text, [WINDOW]).dropDuplicates([question_key, "at", "hash"])
    asked = asked.select(F.col(question_key).alias("_item"), F.col("length").alias("_length"), F.col("at").alias("_at"), "hash",
                         F.col("words").alias("_words"))
    short = F.col("_length") < SURE_LENGTH
    n_asked, sizes = asked.agg(F.count("*"), F.collect_set(F.least("_length", F.lit(WINDOW)))).first()
    if n_asked <= BROADCAST_WINDOWS:
        asked = F.broadcast(asked)
    # A short question is one part, which may begin anywhere in a text.
    below = [(size, 1) for size in sorted(sizes) if size < WINDOW]
    kinds = below if (WINDOW - 1, 1) in below else [*below, (WINDOW - 1, 2)]
    parts = _parts(questions, question_key, text, [(WINDOW - 1, 1)]).select("part").distinct()
    holders = _parts(texts, key, text, kinds).join(F.broadcast(parts) if n_asked <= BROADCAST_WINDOWS else parts, "part", "left_semi")
    texts = texts.join(materialize(holders.select(key).distinct(), "leak-candidates"), key, "left_semi")
    held_windows = _windows(texts, key, text, sorted({*sizes, WINDOW}))
    lined_up = _lined_up(held_windows.select(F.col(key).alias("_text"), "at", "hash", "words").join(asked, "hash"))
    # A short question has no room for full windows on both sides of an insertion, so its best diagonal alone counts.
    held = F.when(F.first(short), F.max("n")).otherwise(F.sum("n"))
    share = held / F.greatest(F.lit(1), F.first("_length") - (WINDOW - 1))
    return (
        lined_up.groupBy("_text", "_item")
        .agg(F.least(F.lit(1.0), share).alias("share"),
             F.max(F.exists("slots", lambda pair: pair["_words"] != pair["words"])).alias("reparameterised"))
        .where(F.col("share") >= min_share)
        .select(F.col("_text").alias(key), F.col("_item").alias(question_key), "share", "reparameterised")
    )
