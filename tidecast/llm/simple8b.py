"""Simple-8b: integers packed into 64-bit words.

The top four bits of a word (the selector) say how many equally wide values the other
sixty hold, from 60 single bits to one value of 60 bits.  A wider value is an escape:
the word holds its place in a list kept beside the words.  Values are packed in
blocks that begin with a new word, so blocks are packed side by side with array
operations and can be read alone.
"""

from __future__ import annotations

import numpy as np

COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)  # values in a word, for selectors 1 to 14
BLOCK = 1024  # values
_PER_WORD = np.array([1, *COUNTS, 0])


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, number of the first word of each block, escaped values) for unsigned integers."""
    values = values.astype(np.uint64)
    n = len(values)
    if not n:
        return values, np.zeros(0, dtype=np.int64), values
    width = np.frexp(values.astype(np.float64))[1].astype(np.uint8)
    left = np.minimum(BLOCK - np.arange(n) % BLOCK, n - np.arange(n))
    selector = np.zeros(n, dtype=np.int8)
    widest, reach = width, 1  # the widest of the next ``reach`` values
    for number, count in reversed([*enumerate(COUNTS, 1)]):
        step = count - reach
        if step:
            longer = widest.copy()
            longer[:n - step] = np.maximum(widest[:n - step], widest[step:])
            widest, reach = longer, count
        selector[(widest <= 60 // count) & (left >= count)] = number
    steps = _PER_WORD[selector]
    first = np.zeros(n, dtype=bool)
    at = np.arange(0, n, BLOCK)
    ends = np.minimum(at + BLOCK, n)
    while len(at):
        first[at] = True
        at = at + steps[at]
        at, ends = at[at < ends], ends[at < ends]
    starts = np.flatnonzero(first)
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for number, count in enumerate(COUNTS, 1):
        mine = np.flatnonzero(chosen == number)
        for i in range(count if len(mine) else 0):
            words[mine] |= values[starts[mine] + i] << np.uint64(i * (60 // count))
    escaped = chosen == 0
    words[escaped] = np.arange(escaped.sum())
    return words, np.searchsorted(starts, np.arange(0, n, BLOCK)), values[starts[escaped]]


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The values of ``words``: a whole packing, or any run of its blocks."""
    selector = (words >> np.uint64(60)).astype(np.int8)
    ends = np.cumsum(_PER_WORD[selector])
    values = np.empty(ends[-1] if len(ends) else 0, dtype=np.uint64)
    begin = ends - _PER_WORD[selector]
    for number, count in enumerate(COUNTS, 1):
        mine = np.flatnonzero(selector == number)
        bits = 60 // count
        for i in range(count if len(mine) else 0):
            values[begin[mine] + i] = words[mine] >> np.uint64(i * bits) & np.uint64((1 << bits) - 1)
    escaped = selector == 0
    values[begin[escaped]] = escapes[words[escaped].astype(np.int64)]
    return values
