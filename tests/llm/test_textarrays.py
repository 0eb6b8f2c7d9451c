"""Tables that the array functions share."""

from __future__ import annotations

from tideload.llm.textarrays import CHUNK_BYTES, INVERSE, MULTIPLIER, powers


def test_a_process_keeps_one_table_of_powers():
    assert powers(10)[0] is powers(CHUNK_BYTES + 1)[0]
    for n in (CHUNK_BYTES + 1, CHUNK_BYTES + 2):  # the second is for a longer text
        up, down = powers(n)
        assert len(up) >= n and [int(x[n - 1]) for x in (up, down)] == [pow(x, n - 1, 2**64) for x in (MULTIPLIER, INVERSE)]
