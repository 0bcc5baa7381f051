from domus.operators.audits import repeated_load_rows
from domus.operators.profiling import profile_duplicates
from domus.schema import RAW_SCHEMA


def _raw(spark):
    def row(load, **values):
        return tuple({**dict.fromkeys(RAW_SCHEMA.fieldNames()), "_loaded_at": load, **values}.values())

    # The same text in another column, an empty text and NULL are different rows.
    return spark.createDataFrame([
        row("a", city="Lyon"), row("a", city="Lyon"), row("a", country="Lyon"), row("a"), row("a", city=""),
        row("b", city="Lyon"), row("b", city="lyon"), row("b"), row("b"), row("b", country="", city="Lyon")], RAW_SCHEMA).coalesce(1)


def _below_first_shuffle(frame):
    return frame._jdf.queryExecution().executedPlan().toString().split("Exchange")[-1]


def test_repeated_rows_are_compared_exactly_without_moving_their_text(spark):
    result = repeated_load_rows(_raw(spark))
    assert sorted(map(tuple, result.collect())) == [("a", 5, 4, 1, 0), ("b", 5, 4, 1, 3)]
    keys = _below_first_shuffle(result).split("HashAggregate(keys=[")[1].split("]")[0]
    assert "city" not in keys


def test_duplicates_are_exact_and_nothing_gathers_rows_before_the_shuffle(spark):
    result = profile_duplicates(_raw(spark))
    assert sorted((r["_loaded_at"], r["city"], r["copies"]) for r in result.collect()) == [("a", "Lyon", 2), ("b", None, 2)]
    assert "HashAggregate" not in _below_first_shuffle(result)
