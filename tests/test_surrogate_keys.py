from bisect import bisect_left

from shelfwise.operators.surrogate_keys import cuts_below


def test_ranges_of_keys_are_found_by_binary_search(spark):
    keys = spark.createDataFrame([(n,) for n in range(-3, 70)], "n bigint")
    for cuts in ([], [5], [0, 1], [2 * i for i in range(31)], [2 * i for i in range(32)]):
        got = keys.select("n", cuts_below(keys.n, cuts).alias("below")).collect()
        assert [r.below for r in got] == [bisect_left(cuts, r.n) for r in got]
