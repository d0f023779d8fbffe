import numpy as np
import pytest

from tidelog.llm.hash_tables import edges, pack, unpack
from tidelog.llm.kneser_ney import _shares


@pytest.mark.parametrize("values", [np.array([7], dtype=np.uint64), np.array([0, 2**64 - 1, 5], dtype=np.uint64), np.array([0.5, -3, 1e30], dtype=np.float32)])
def test_packed_values_come_back(values):
    assert unpack(pack(values), len(values), values.dtype).tolist() == values.tolist()


@pytest.mark.parametrize("parts", [1, 2, 3, 8, 211])
def test_each_range_of_codes_belongs_to_one_pass(parts):
    shares = _shares(parts, 2)
    assert int(shares[0][0]) == 0 and int(shares[-1][1]) == 2**64 - 1
    for (_, last), (first, _) in zip(shares, shares[1:]):
        assert int(last) + 1 == int(first) and first in edges(parts)
