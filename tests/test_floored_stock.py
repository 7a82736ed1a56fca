import random

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.operators.floored_stock import floored_stock_levels

KEYS = ["store_id", "product_id"]


def sequential(movements, opening):
    """The recursion applied one movement at a time."""
    amounts = dict(opening)
    out = {}
    for store, product, seq, pos, delta, set_to in sorted(movements, key=lambda m: (m[2], m[3])):
        key = (store, product)
        before = amounts.get(key, 0)
        after = max(before + delta, 0) if set_to is None else max(set_to, 0)
        amounts[key] = after
        out[(seq, pos)] = (before, after)
    return out


def run(spark, movements, opening, chunk):
    mdf = spark.createDataFrame(movements, "store_id long, product_id long, seq long, pos int, delta long, set_to long")
    odf = spark.createDataFrame([(k[0], k[1], v) for k, v in opening.items()],
                                "store_id long, product_id long, amount long")
    rows = floored_stock_levels(mdf, odf, KEYS, chunk_width=chunk).collect()
    return {(r.seq, r.pos): (r.amount_before, r.amount_after) for r in rows}


def test_floor_applies_at_every_step(spark):
    # 5, sell 8, restock 4 leaves 4, not 1.
    movements = [(1, 1, 1, 0, -8, None), (1, 1, 2, 0, 4, None)]
    got = run(spark, movements, {(1, 1): 5}, chunk=1)
    assert got == {(1, 0): (5, 0), (2, 0): (0, 4)}


def test_negative_opening_is_not_floored_before_first_move(spark):
    movements = [(1, 1, 1, 0, 5, None)]
    assert run(spark, movements, {(1, 1): -3}, chunk=10) == {(1, 0): (-3, 2)}


def test_counts_reset_and_are_floored(spark):
    movements = [(1, 1, 1, 0, 7, None), (1, 1, 2, 0, None, 0), (1, 1, 3, 0, 6, None),
                 (1, 1, 4, 0, None, -4), (1, 1, 5, 0, -1, None), (2, 1, 5, 1, None, 10)]
    want = sequential(movements, {(1, 1): 8})
    for chunk in (1, 2, 3, 100):
        assert run(spark, movements, {(1, 1): 8}, chunk) == want


@settings(max_examples=15, deadline=None)
@given(st.integers(min_value=0, max_value=10_000), st.sampled_from([1, 3, 7, 1000]))
def test_matches_sequential_model(spark, seed, chunk):
    rng = random.Random(seed)
    movements = []
    for seq in range(1, rng.randint(1, 60)):
        for pos in range(rng.randint(1, 3)):
            key = (rng.randint(1, 2), rng.randint(1, 3))
            if rng.random() < 0.2:
                movements.append((*key, seq, pos, None, rng.randint(-3, 20)))
            else:
                movements.append((*key, seq, pos, rng.randint(-15, 12), None))
    opening = {(s, p): rng.randint(-5, 30) for s in (1, 2) for p in (1, 2) if rng.random() < 0.7}
    assert run(spark, movements, opening, chunk) == sequential(movements, opening)
