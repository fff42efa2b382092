"""A keyed permutation of mixed-radix numbers, implemented as a column expression.

The symbols at even and odd indices form the two halves of a Feistel network. Each round shifts every
symbol of one half, modulo its radix, by a SHA-256 function of the key and the other half. A round
can be inverted by subtracting the same offsets, so distinct inputs always produce distinct outputs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    contains,
    conv,
    get,
    length,
    lit,
    position,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    substring,
    transform,
    when,
    zip_with,
)

from tallyhouse.llm.expressions import let, replace_matches

_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A format-preserving cipher for one ``key``. Each ``tweak`` selects an independent permutation."""

    key: str = field(repr=False)
    tweak: str

    def permute(self, symbols: Column, radices: Column) -> Column:
        """Encrypt an array of integers, each of which must be less than the radix at the same index."""

        def apply_round(state: Column, round_no: Column) -> Column:
            def shift_symbol(digest: Column, symbol: Column, index: Column) -> Column:
                offset = conv(
                    substring(sha2(concat_ws(",", digest, index), 256), 1, 15), 16, 10
                )
                shifted = (symbol + offset.cast("bigint")) % get(radices, index)
                return when((index + round_no) % 2 == 0, shifted).otherwise(symbol)

            fixed_half = F.filter(
                state, lambda _, index: (index + round_no) % 2 == 1
            ).cast("array<string>")
            round_hash = sha2(
                concat_ws(
                    ",",
                    lit(f"{self.key},{self.tweak}"),
                    round_no,
                    size(state),
                    fixed_half,
                ),
                256,
            )
            return let(
                round_hash,
                lambda digest: transform(
                    state, lambda symbol, index: shift_symbol(digest, symbol, index)
                ),
            )

        return aggregate(
            sequence(lit(1), lit(_ROUNDS)), symbols.cast("array<bigint>"), apply_round
        )

    def respell(self, text: Column, alphabets: Sequence[str]) -> Column:
        """Encrypt characters found in ``alphabets``, each within its own alphabet. Other characters are unchanged."""
        char_pattern = f"[{''.join(alphabets)}]"
        chars = regexp_extract_all(text, lit(char_pattern), 0)

        def find_alphabet(char: Column) -> Column:
            return F.filter(
                lit(list(alphabets)), lambda alphabet: contains(alphabet, char)
            )[0]

        def encrypt_chars(char_alphabets: Column) -> Column:
            symbols = zip_with(
                chars,
                char_alphabets,
                lambda char, alphabet: position(char, alphabet) - 1,
            )
            encrypted = let(
                transform(char_alphabets, lambda alphabet: length(alphabet)),
                lambda radices: self.permute(symbols, radices),
            )
            return zip_with(
                char_alphabets,
                encrypted,
                lambda alphabet, symbol: substring(alphabet, symbol.cast("int") + 1, 1),
            )

        return replace_matches(
            text, char_pattern, let(transform(chars, find_alphabet), encrypt_chars)
        )
