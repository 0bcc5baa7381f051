"""Texts come back whole from their rearranged form, also long, odd and repeated ones."""

import hashlib

from pyspark.sql import functions as F

from domus.llm import infilling

LONG = "".join(f"line {i}\n" for i in range(30_000))
TEXTS = [(1, "one\ntwo\nthree"), (2, None), (3, ""), (4, "\n\n"), (5, "a <M> b\nc"), (6, "x" * 100_000), (7, LONG), (8, "é\r\nß"), (8, "é\r\nß"), (None, "no key\nat all\n")]


def outputs(spark, rows=TEXTS, **options):
    return infilling.rearrange(spark.createDataFrame(rows, "doc_id long, text string").withColumn("form", F.lit(1)).repartition(3), **options)


def parts(text, form):
    """Prefix, middle and suffix as they stand in an output."""
    prefix, suffix = ("<S>", "<P>") if form == "spm" else ("<P>", "<S>")
    one, two = text.removeprefix(prefix).split(suffix)
    two, middle = two.split("<M>")
    return (two, middle, one) if form == "spm" else (one, middle, two)


def test_outputs_and_restored_texts(spark):
    found = outputs(spark)
    forms = {}
    for row in infilling.whole_texts(found).collect():
        (original,) = {text or "" for key, text in TEXTS if key == row.doc_id}
        forms[row.doc_id] = row.form
        if row.form == "plain":
            assert row.text == original
        else:
            assert "".join(parts(row.text, row.form)) == original
            assert all(part.endswith("\n") for part in parts(row.text, row.form)[:2] if part and not original.endswith(part))
    assert {key for key, form in forms.items() if form == "plain"} == {2, 3, 5}
    restored = infilling.whole_texts(infilling.restore(found)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in restored) == sorted((key or 0, text or "") for key, text in TEXTS)


def test_shares_of_the_forms(spark):
    rows = [(i, "a\nb\nc\n") for i in range(2000)]
    count = lambda **options: infilling.digests(outputs(spark, rows, **options)).map(lambda row: row[0].form).countByValue()
    half = count(percent=50, suffix_first_percent=25)
    assert abs(half["plain"] - 1000) < 100 and abs(half["spm"] - 250) < 70
    assert count(percent=0) == {"plain": 2000}


def test_digests_are_those_of_the_whole_texts(spark):
    found = outputs(spark)
    whole = {(r.doc_id, hashlib.sha256(r.text.encode()).hexdigest()) for r in infilling.whole_texts(found).collect()}
    assert {(head.key, digest) for head, digest in infilling.digests(found).collect()} == whole


def test_sorting_back_needs_no_second_shuffle(spark):
    found = outputs(spark)
    assert infilling.restore(found).partitioner == found.partitioner
    assert infilling.restore(found).toDebugString().decode().count("ShuffledRDD") == found.toDebugString().decode().count("ShuffledRDD")


def test_an_empty_table(spark):
    assert infilling.whole_texts(outputs(spark, [])).collect() == []
