from collections import Counter

import numpy as np

from tallyflow.llm import packed
from tallyflow.llm.packed import make_entry_dtype, make_entries
from tallyflow.operators.frames import create_literal_df
from tests.support import get_query_plan, collect_sorted_rows


def test_finds_duplicate_keys_across_multiple_shuffles(spark, rng, monkeypatch):
    monkeypatch.setattr(packed, "ENTRIES_AT_ONCE", 50)
    monkeypatch.setattr(packed, "MAX_FAN_OUT", 4)
    keys = [rng.randrange(4_000) if n % 3 else -1 for n in range(3_000)]
    entry_dtype = make_entry_dtype(doc_id=np.int64)

    def generate_entries(batches):
        for batch in batches:
            yield from np.array_split(
                make_entries(entry_dtype, **batch.to_pandas()), 20
            )

    keys_df = create_literal_df(
        spark, enumerate(keys), "doc_id bigint, key bigint"
    ).repartition(3)
    shared_df = packed.find_shared_entries(
        keys_df, generate_entries, entry_dtype, expected=len(keys)
    )
    assert get_query_plan(shared_df).count(") FlatMapGroupsInArrow") == 3
    counts = Counter(keys)
    assert collect_sorted_rows(shared_df, "doc_id", "key") == [
        (n, k) for n, k in enumerate(keys) if counts[k] > 1
    ]
