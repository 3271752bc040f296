import hashlib
from collections import Counter

import numpy as np

from stagelake.llm import exact_dedup
from stagelake.llm.cuckoo import CuckooFilter, CountedKeySet
from stagelake.llm.exact_dedup import DedupIndex
from tests.helpers import to_multiset
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, make_documents_df


def normalize_text(text):
    return (text or "").encode().lower()


def test_cuckoo_filter_has_no_false_negatives_and_few_false_positives():
    keys = np.arange(3600)
    cuckoo = CuckooFilter.empty(1024)
    assert cuckoo.insert(keys) and cuckoo.contains(keys).all()
    assert cuckoo.contains(np.arange(10**6, 2 * 10**6)).mean() < 2e-4
    cuckoo.delete(keys[::2])
    assert cuckoo.contains(keys[1::2]).all() and np.count_nonzero(cuckoo.slots) == 1800
    assert not cuckoo.insert(np.arange(10**4, 2 * 10**4))


def test_counted_key_set_matches_counter_after_resizes_false_positives_and_deletes():
    rng, key_set, expected = np.random.default_rng(1), CountedKeySet.empty(), Counter()
    for _ in range(3):
        added = rng.integers(0, 500_000, 60_000)
        key_set.add(added, np.ones_like(added))
        expected.update(added.tolist())
        removed = rng.choice(list(expected), 20_000, replace=False)
        key_set.remove(removed, np.ones_like(removed))
        expected -= Counter(removed.tolist())
        assert dict(zip(key_set.keys.tolist(), key_set.copies.tolist())) == expected
        assert key_set.cuckoo.contains(key_set.keys).all() and np.count_nonzero(
            key_set.cuckoo.slots
        ) == len(expected)
        assert (
            {key for key, count in expected.items() if count > 1}
            <= set(key_set.hits.tolist())
            < set(expected)
        )


def test_find_exact_duplicates_matches_grouping_by_text(spark, without_broadcasts):
    rows = [
        *EDGE_CASE_ROWS,
        (None, "X"),
        *((doc_id, "A Hot Text") for doc_id in range(1000, 1500)),
    ]
    texts = [normalize_text(row[1]) for row in rows]
    expected = []
    for (doc_id, *_), text in zip(rows, texts):
        matching_ids = [
            row[0] for row, other_text in zip(rows, texts) if other_text == text
        ]
        keep_id = max(set(matching_ids) - {None}, default=None)
        expected.append(
            (
                doc_id,
                keep_id,
                len(matching_ids),
                doc_id == keep_id,
                hashlib.sha256(text).hexdigest(),
            )
        )
    assert to_multiset(
        exact_dedup.find_exact_duplicates(make_documents_df(spark, rows)).drop(
            "text_hash"
        )
    ) == to_multiset(expected)


def test_drop_exact_duplicates_keeps_one_full_row_per_text(
    odd_docs, without_broadcasts
):
    last_row_by_text = {
        normalize_text(row[1]): (*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_ROWS
    }
    deduplicated_df = exact_dedup.drop_exact_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns and to_multiset(
        deduplicated_df
    ) == to_multiset(last_row_by_text.values())


def test_saved_index_supports_inserts_and_deletes(spark, tmp_path):
    initial_df = make_documents_df(
        spark, [(1, "red"), (2, "RED"), (3, "green"), (4, "blue")]
    )
    index = DedupIndex.empty(spark, 10).insert(initial_df).save(str(tmp_path / "index"))
    query_df = make_documents_df(
        spark, [(10, "Red"), (11, "green"), (12, "pink"), (13, None)]
    )
    assert to_multiset(index.find(query_df)) == to_multiset([(10, 2, 2), (11, 3, 1)])

    pruned_index = index.delete(
        make_documents_df(spark, [(2, None), (3, None), (3, None), (77, None)])
    )
    updated_index = pruned_index.insert(
        make_documents_df(spark, [(5, "pink"), (6, "Blue")])
    )
    assert to_multiset(updated_index.find(query_df)) == to_multiset(
        [(10, 1, 1), (12, 5, 1)]
    )
    assert to_multiset(
        updated_index.verdicts().select("doc_id", "keep_id")
    ) == to_multiset([(1, 1), (4, 6), (5, 5), (6, 6)])
