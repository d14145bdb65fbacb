from starloom.learning import recommendations
from starloom.learning.recommendations import recommend_products
from tests.helpers import to_multiset


def test_pairs_and_candidates_have_no_string_columns(hashed_shop, writes):
    assert recommend_products(hashed_shop).count() == 100 * 10
    string_columns = {
        name
        for write in writes
        for name, dtype in write.types.items()
        if "string" in dtype
    }
    assert string_columns == {"product_id", "because_of"}


def test_splitting_customer_across_tasks_preserves_results(hashed_shop, monkeypatch):
    expected = to_multiset(recommend_products(hashed_shop))
    monkeypatch.setattr(recommendations, "PURCHASES_PER_PART", 4)
    assert to_multiset(recommend_products(hashed_shop)) == expected
