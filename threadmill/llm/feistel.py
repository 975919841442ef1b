"""Format-preserving keyed permutations, implemented as column expressions.

A value is a list of symbols, each less than its own radix. Ten Feistel rounds alternate between adding a keyed
SHA-256 stream of the odd-indexed symbols to the even-indexed ones and vice versa. For any radices, this
permutes the values of a given format (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat_ws,
    conv,
    length,
    lit,
    pmod,
    position,
    regexp_extract_all,
    sha2,
    size,
    split,
    substring,
    transform,
    when,
    zip_with,
)

DIGITS = (string.digits,)
# Each character stays within its alphabet. Letters have the same index in both cases, so case does not break linkage.
ALPHANUMERIC = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ",
)
HEXADECIMAL = (string.digits, "abcdef", "ABCDEF")

_ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once regardless of how often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def interleave(separators: Column, parts: Column) -> Column:
    """Concatenate `parts` with `separators` before, between and after them. Expects one more separator than parts."""
    return array_join(
        zip_with(
            separators, parts, lambda separator, part: concat_ws("", separator, part)
        ),
        "",
    )


@dataclass(frozen=True)
class Cipher:
    """A family of permutations keyed by a secret, or their inverses. Each `tweak` selects an independent one."""

    secret: str = field(repr=False)
    inverse: bool = False

    def permute(self, symbols: Column, radices: Column, tweak: str) -> Column:
        """Map an array of integers, each in `[0, radix)`, to another array with the same radices."""
        rounds, sign = (
            (range(_ROUNDS)[::-1], -1) if self.inverse else (range(_ROUNDS), 1)
        )

        def apply_round(state: Column, round_idx: Column) -> Column:
            fixed_half = array_join(
                F.filter(state, lambda _, idx: idx % 2 != round_idx % 2), ","
            )
            seed = sha2(
                concat_ws(
                    "|",
                    lit(f"{self.secret}|{tweak}"),
                    size(state),
                    round_idx,
                    fixed_half,
                ),
                256,
            )

            def shift_symbol(seed: Column, symbol: Column, idx: Column) -> Column:
                offset = conv(
                    substring(sha2(concat_ws("|", seed, idx), 256), 1, 15), 16, 10
                ).cast("bigint")
                return when(
                    idx % 2 == round_idx % 2, pmod(symbol + sign * offset, radices[idx])
                ).otherwise(symbol)

            return let(
                seed,
                lambda seed: transform(
                    state, lambda symbol, idx: shift_symbol(seed, symbol, idx)
                ),
            )

        return aggregate(lit(list(rounds)), symbols.cast("array<bigint>"), apply_round)

    def scramble(
        self, value: Column, tweak: str, alphabets: Sequence[str] = DIGITS
    ) -> Column:
        """Apply the cipher jointly to all characters in `alphabets`. Others pass through and do not affect them."""
        pattern = f"[{''.join(alphabets)}]"

        def find_alphabet(char: Column) -> Column:
            return F.filter(
                lit(list(alphabets)), lambda alphabet: alphabet.contains(char)
            )[0]

        def substitute(chars: Column, charsets: Column) -> Column:
            symbols = zip_with(
                chars, charsets, lambda char, alphabet: position(char, alphabet) - 1
            )
            permuted = let(
                transform(charsets, length),
                lambda radices: self.permute(symbols, radices, tweak),
            )
            return zip_with(
                charsets,
                permuted,
                lambda alphabet, symbol: substring(alphabet, symbol.cast("int") + 1, 1),
            )

        substituted = let(
            regexp_extract_all(value, lit(pattern), 0),
            lambda chars: let(
                transform(chars, find_alphabet),
                lambda charsets: substitute(chars, charsets),
            ),
        )
        return interleave(split(value, pattern), substituted)
