import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyshelf.llm.cuckoo import SLOTS_PER_BUCKET, CuckooFilter


def hashes(seed, count):
    return np.random.default_rng(seed).integers(-(2**63), 2**63, count)


def test_nearly_full_filter_has_no_false_negatives_and_few_false_positives():
    members = hashes(1, 29_400)
    cuckoo_filter = CuckooFilter.load(None, CuckooFilter.buckets_for(29_400))
    cuckoo_filter.insert(members)
    loaded_filter = CuckooFilter.load(cuckoo_filter.to_bytes(), 8192)
    assert loaded_filter.slots.shape == (8192, SLOTS_PER_BUCKET)
    assert loaded_filter.might_contain(members).all()
    assert loaded_filter.might_contain(hashes(2, 200_000)).mean() < 1 / 4000


def test_filter_grows_past_capacity_and_can_be_emptied():
    members = hashes(3, 5000)
    cuckoo_filter = CuckooFilter.load(None, 16)
    for batch in np.split(members, 5):
        cuckoo_filter.insert(batch)
    cuckoo_filter.delete(members[:2500])
    assert cuckoo_filter.might_contain(members[2500:]).all()
    cuckoo_filter.delete(members[2500:])
    assert not cuckoo_filter.slots.any()
    with pytest.raises(KeyError):
        cuckoo_filter.delete(members[:1])


@settings(deadline=None, max_examples=60)
@given(st.lists(st.sets(st.tuples(st.integers(0, 3), st.integers(0, 15))), max_size=6))
def test_delete_preserves_members_with_colliding_fingerprints(states):
    cuckoo_filter = CuckooFilter.load(None, 4)
    members = set()
    for state in states:
        next_members = {high_bits << 32 | low_bits for high_bits, low_bits in state}
        cuckoo_filter.delete(np.array(sorted(members - next_members), np.int64))
        cuckoo_filter.insert(np.array(sorted(next_members - members), np.int64))
        members = next_members
        assert cuckoo_filter.might_contain(np.array(sorted(members), np.int64)).all()
        assert np.count_nonzero(cuckoo_filter.slots) == len(members)
