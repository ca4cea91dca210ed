from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from tests.support import assert_same_rows, table
from tillhouse.operators.baskets import LARGE_BASKET_THRESHOLD, Baskets
from tillhouse.operators.similarity import find_similar_pairs


def random_baskets(count: int = 150) -> list[set]:
    rng = Random(0)
    return [set(rng.sample(range(25), rng.randint(1, 6))) for _ in range(count)]


def make_baskets(spark, baskets: list[set]) -> Baskets:
    items = [
        (basket_id, product)
        for basket_id, basket in enumerate(baskets)
        for product in basket
    ]
    return Baskets(table(spark, "basket int, product_id bigint", items))


def support_count(baskets: list[set], *products: int) -> int:
    return sum(basket.issuperset(products) for basket in baskets)


@pytest.mark.parametrize("long_baskets", [0, 2, 5])
def test_pair_counts_are_exact_for_any_number_of_large_baskets(spark, long_baskets):
    rng = Random(1)
    baskets = random_baskets()
    products = range(2 * LARGE_BASKET_THRESHOLD)
    baskets += [
        set(rng.sample(products, LARGE_BASKET_THRESHOLD + 10))
        for _ in range(long_baskets)
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (
            a,
            b,
            count,
            count
            * len(baskets)
            / support_count(baskets, a)
            / support_count(baskets, b),
        )
        for (a, b), count in pair_counts.items()
        if count >= 3
    ]
    assert_same_rows(make_baskets(spark, baskets).pairs(3), expected)


def test_large_basket_is_counted_without_pair_explosion(spark):
    baskets = [{1, 2}, {1, 2, 3}, set(range(100_000))]
    assert_same_rows(make_baskets(spark, baskets).pairs(3), [(1, 2, 3, 1.0)])


def test_large_baskets_with_low_overlap_avoid_pair_explosion(spark):
    baskets = [{-1, -2, *range(10_000 * n, 10_000 * (n + 2))} for n in range(8)]
    assert_same_rows(make_baskets(spark, baskets).pairs(3), [(-2, -1, 8, 1.0)])
    assert_same_rows(
        make_baskets(spark, baskets).bundles(4, Fraction(0)), [("-2,-1", 2, 8, 1.0)]
    )


@pytest.mark.parametrize("also_sold_singly", [0, 2])
def test_unrelated_large_basket_adds_no_mined_itemsets(
    spark, monkeypatch, also_sold_singly
):
    large_basket = set(range(100, 101 + LARGE_BASKET_THRESHOLD))
    single_item_baskets = [{product} for product in large_basket] * also_sold_singly
    original_mine_sets = Baskets._mine_sets
    mined_dfs = []
    monkeypatch.setattr(
        Baskets,
        "_mine_sets",
        lambda *args: mined_dfs.append(original_mine_sets(*args)) or mined_dfs[-1],
    )
    baskets = make_baskets(
        spark, [set(range(18))] * 2 + [large_basket] + single_item_baskets
    )
    assert baskets.bundles(3, Fraction(0)).isEmpty()
    assert mined_dfs and all(itemsets_df.isEmpty() for itemsets_df in mined_dfs)


@pytest.mark.parametrize("giant", [[], [set(range(0, 6000, 2))]])
def test_bundles_of_any_size_meet_min_count_and_min_support(spark, giant):
    small_baskets = random_baskets() + [{2, 4, 10, 12, 20}] * 3
    baskets = small_baskets + giant
    itemsets = {
        s
        for basket in small_baskets
        for n in range(2, 7)
        for s in combinations(sorted(basket), n)
    }
    expected = [
        (",".join(map(str, products)), len(products), count, count / len(baskets))
        for products in itemsets
        if (count := support_count(baskets, *products)) >= 4
    ]
    assert_same_rows(
        make_baskets(spark, baskets).bundles(3, Fraction(4, len(baskets))), expected
    )


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(3, 5), Fraction(1)])
def test_similar_pairs_match_brute_force_jaccard(spark, cluster_sized, threshold):
    rng = Random(0)
    word_sets = [
        set(rng.sample("abcdefghijkl", rng.randint(1, 11))) for _ in range(200)
    ]
    word_sets += [
        {f"w{n}" for n in rng.sample(range(70), rng.randint(50, 65))} for _ in range(12)
    ]
    word_sets += [{"a", "b", "c"}] * 100
    word_sets_df = table(
        spark, "id int, words array<string>", enumerate(map(sorted, word_sets))
    )
    expected = [
        (a, b, len(word_sets[a] & word_sets[b]) / len(word_sets[a] | word_sets[b]))
        for a, b in combinations(range(len(word_sets)), 2)
        if len(word_sets[a] & word_sets[b])
        >= threshold * len(word_sets[a] | word_sets[b])
    ]
    assert_same_rows(find_similar_pairs(word_sets_df, threshold), expected)


def test_unsupported_similarity_threshold_raises(spark):
    with pytest.raises(ValueError, match="above one half"):
        find_similar_pairs(
            table(spark, "id int, words array<string>", []), Fraction(1, 2)
        )
