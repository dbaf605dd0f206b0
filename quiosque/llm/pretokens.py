"""Where the pieces of byte-level BPE begin, found without a regular expression.

The pieces are contractions (``'s 't 're 've 'm 'll 'd``), runs of letters, of numbers or of other
signs, each with the one space before it, and runs of white space up to such a space.  Each character
moves a small automaton from one state to the next.  Such moves compose associatively, and few
different ones ever arise, so all states of a text come from a parallel prefix scan over a table of
compositions.
"""

from __future__ import annotations

import functools
import unicodedata

import numpy as np

# what the last character belongs to: a finished piece, a run of one kind, a single space that the
# next run takes in, or a contraction that still needs one or two letters
DONE, LETTERS, NUMBERS, OTHERS, SPACES, JOINING, ONE_MORE, TWO_MORE = range(8)
# what the next character is; LAST_SPACE ends a run of white space but cannot join the next piece
LETTER, NUMBER, OTHER, SPACE, LAST_SPACE, JOIN, SHORT, LONG = range(8)

# characters with the property White_Space
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
               0x205F, 0x3000]


def _move(state: int, sign: int) -> tuple[int, bool]:
    """The next state, and whether this character begins a piece."""
    if sign == LETTER:
        if state in (ONE_MORE, TWO_MORE):
            return (DONE if state == ONE_MORE else ONE_MORE), False
        return LETTERS, state not in (LETTERS, JOINING)
    if sign == NUMBER:
        return NUMBERS, state not in (NUMBERS, JOINING)
    if sign in (OTHER, SHORT, LONG):
        if state in (OTHERS, JOINING):
            return OTHERS, False
        return {OTHER: OTHERS, SHORT: ONE_MORE, LONG: TWO_MORE}[sign], True
    if sign == SPACE:
        return SPACES, state != SPACES
    return (DONE if sign == LAST_SPACE else JOINING), True


@functools.cache
def _tables() -> tuple[np.ndarray, ...]:
    """Character classes, each sign's move, compositions of moves, and beginnings of pieces."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))[0]
        if kind in "LN":
            kinds[code] = LETTER if kind == "L" else NUMBER
    kinds[WHITE_SPACE] = SPACE
    simple = [tuple(_move(s, sign)[0] for s in range(8)) for sign in range(8)]
    # the first character of a text meets a finished piece, whatever came before
    simple += [(move[DONE],) * 8 for move in simple]
    moves = list(dict.fromkeys(simple))
    for first in moves:                      # grows until no new composition arises
        for then in simple:
            both = tuple(then[s] for s in first)
            if both not in moves:
                moves.append(both)
    number = {m: i for i, m in enumerate(moves)}
    composed = np.array([[number[tuple(b[s] for s in a)] for b in moves] for a in moves], np.uint8)
    begins = np.array([[_move(s, sign)[1] for sign in range(8)] for s in range(8)])
    return (kinds, np.array([number[m] for m in simple], np.uint8), composed,
            np.array([m[DONE] for m in moves], np.uint8), begins)


def _scan(moves: np.ndarray, composed: np.ndarray) -> np.ndarray:
    """Each prefix of the moves as one move."""
    if len(moves) < 2:
        return moves
    pairs = _scan(composed[moves[:-1:2], moves[1::2]], composed)
    out = np.empty_like(moves)
    out[0] = moves[0]
    out[1::2] = pairs
    out[2::2] = composed[pairs[:len(out[2::2])], moves[2::2]]
    return out


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which the pieces of all texts begin."""
    if not len(data):
        return np.empty(0, np.int64)
    kinds, moves, composed, state_of, begins = _tables()
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    places = np.flatnonzero((data & 0xC0) != 0x80)
    first = np.zeros(len(codes) + 1, bool)
    first[np.searchsorted(places, offsets)] = True
    first, ends = first[:-1], first[1:]
    ends[-1] = True
    signs = kinds[codes]
    space = signs == SPACE
    run_ends = np.flatnonzero(space[:-1] & ~space[1:] & ~ends[:-1])
    signs[run_ends] = np.where(codes[run_ends] == 32, JOIN, LAST_SPACE)
    quotes = np.flatnonzero((codes == 39) & ~ends)
    next1 = codes[quotes + 1]
    signs[quotes[np.isin(next1, [ord(c) for c in "stmd"])]] = SHORT
    longer = ~ends[quotes + 1]
    quotes, next1 = quotes[longer], next1[longer]
    pairs = next1 * 256 + np.minimum(codes[quotes + 2], 255)
    signs[quotes[np.isin(pairs, [ord(a) * 256 + ord(b) for a, b in ("re", "ve", "ll")])]] = LONG
    before = np.full(len(codes), DONE, np.uint8)
    before[1:] = state_of[_scan(moves[signs + 8 * first], composed)[:-1]]
    before[first] = DONE
    return places[begins[before, signs]]
