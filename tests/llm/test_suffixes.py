import random

import numpy as np
import pytest

from touchline.llm.suffixes import Text, common_prefixes, suffix_array


def texts():
    pick = random.Random(1)
    yield from (b"", b"a", b"aa", b"ab", b"ba", b"aaaaaaaaab", b"baaaaaaaa", b"mississippi", b"\x00\x00\xff\x00", b"abcabcabcabc" * 9)
    for letters in (2, 3, 200):
        for length in (5, 30, 300):
            yield from (bytes(pick.randrange(letters) for _ in range(length)) for _ in range(20))
    line = bytes(pick.randrange(97, 123) for _ in range(70))
    yield line * 30 + b"x" + line * 5 + b"\x00" * 150 + line


@pytest.mark.parametrize("data", list(texts()))
def test_order_and_common_prefixes_equal_a_plain_sort(data):
    text = Text(np.frombuffer(data, np.uint8))
    found = suffix_array(text).tolist()
    assert found == sorted(range(len(data)), key=lambda i: data[i:])
    shared = common_prefixes(text, np.array(found, np.int32), 50).tolist() if data else []
    for a, b in zip(found, found[1:]):
        length = 0
        while length < len(data) - max(a, b) and data[a + length] == data[b + length]:
            length += 1
        assert min(shared[b], 50) == min(length, 50)
