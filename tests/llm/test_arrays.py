from itertools import groupby

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ablens.llm.arrays import coalesce_batches, iter_sorted_groups

PAIR_SCHEMA = pa.schema({"cell": pa.int64(), "block": pa.int32()})
CELL_ID_STRATEGY = st.sampled_from([-(2**63), -1, 0, 2**63 - 2, 2**63 - 1])


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(CELL_ID_STRATEGY, st.integers(0, 2))), st.integers(1, 7))
def test_iter_sorted_groups_preserves_groups_across_batch_boundaries(keys, batch_size):
    records = [dict(zip(PAIR_SCHEMA.names, key, strict=True)) for key in sorted(keys)]
    batches = [
        pa.RecordBatch.from_pylist([], PAIR_SCHEMA),
        *pa.Table.from_pylist(records, PAIR_SCHEMA).to_batches(batch_size),
    ]
    actual = [
        group.to_pylist() for group in iter_sorted_groups(batches, PAIR_SCHEMA.names)
    ]
    assert actual == [list(group) for _, group in groupby(records)]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 9), max_size=6)))
def test_coalesce_batches_preserves_rows_and_meets_min_size_except_last_batch(chunks):
    batches = list(
        coalesce_batches(
            (pa.table({"x": pa.array(chunk, pa.int64())}) for chunk in chunks),
            least_rows=5,
        )
    )
    assert [x for batch in batches for x in batch["x"].tolist()] == [
        x for chunk in chunks for x in chunk
    ]
    assert all(len(batch) >= 5 for batch in batches[:-1])
