import numpy as np
from hypothesis import example, given
from hypothesis import strategies as st

from harmonia.llm.suffix_array import suffix_array


@given(st.one_of(st.lists(st.integers(0, 1), max_size=40), st.lists(st.integers(0, 9), max_size=60)))
@example([0] * 50)
@example([1, 2] * 20)
def test_equals_sorted_suffixes(symbols):
    expected = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected
