"""Keyed permutations of digit strings, implemented as column expressions."""

import hashlib
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat_ws,
    length,
    lit,
    lower,
    pmod,
    position,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    substr,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from hailgrid.functions.columns import let

ROUNDS = 10
HEX_DIGITS = string.digits + "abcdef"


class FeistelCipher:
    """A mixed-radix Feistel network whose round function is keyed SHA-256.

    It follows the design of format-preserving encryption, but is not a certified cipher such as
    FF1. A key derived from the secret appears as a literal in the query plan. If other users can
    read query plans, set `spark.sql.redaction.string.regex` to `feistel-key-\\w+`.
    """

    def __init__(self, secret: str):
        if not secret:
            raise ValueError("The secret must not be empty")
        self._key = f"feistel-key-{hashlib.sha256(secret.encode()).hexdigest()}"

    def permute(self, digits: Column, radices: Column, tweak: str) -> Column:
        """Apply a keyed bijection to an array of digits, each less than its radix.

        Rounds alternate between even and odd positions. Each round shifts its digits by a keyed
        hash of the others, so it is invertible. Each `tweak` gives an independent permutation.
        """

        def apply_rounds(bases: Column) -> Column:
            def apply_round(state: Column, round_index: Column) -> Column:
                def shift_digits(digest: Column) -> Column:
                    def shift_digit(digit: Column, index: Column) -> Column:
                        offset = pmod(xxhash64(digest, index), bases[index]).cast("int")
                        shifted = (digit + offset) % bases[index]
                        return when(index % 2 == round_index % 2, shifted).otherwise(
                            digit
                        )

                    return transform(state, shift_digit)

                fixed_digits = F.filter(
                    state, lambda _, index: index % 2 != round_index % 2
                )
                context = lit(f"{self._key}:{tweak}"), round_index, size(state)
                message = concat_ws(":", *context, fixed_digits.cast("array<string>"))
                return let(sha2(message, 256), shift_digits)

            round_indices = sequence(lit(0), lit(ROUNDS - 1))
            return aggregate(round_indices, digits.cast("array<int>"), apply_round)

        return let(radices, apply_rounds)

    def permute_characters(
        self, value: Column, alphabets: tuple[str, ...], tweak: str
    ) -> Column:
        """Permute the characters found in the lowercase `alphabets`, each within its own alphabet.

        Case and all other characters are preserved and do not affect the permutation, so a value
        gets the same pseudonym regardless of punctuation.
        """
        charset = "".join(alphabets)
        char_pattern = f"[{charset}{charset.upper()}]"

        def find_alphabet(character: Column) -> Column:
            candidates = lit(list(alphabets))
            return F.filter(
                candidates, lambda alphabet: alphabet.contains(lower(character))
            )[0]

        def char_to_digit(character: Column) -> Column:
            return position(lower(character), find_alphabet(character)) - 1

        def digit_to_char(original: Column, digit: Column) -> Column:
            new_char = substr(find_alphabet(original), digit + 1, lit(1))
            return when(original == lower(original), new_char).otherwise(
                upper(new_char)
            )

        def permute_matches(characters: Column) -> Column:
            radices = transform(
                characters, lambda character: length(find_alphabet(character))
            )
            digits = self.permute(transform(characters, char_to_digit), radices, tweak)
            return zip_with(characters, digits, digit_to_char)

        matches = regexp_extract_all(value, lit(char_pattern), 0)
        return replace_matches(value, char_pattern, let(matches, permute_matches))


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of `pattern` with the n-th element of `replacements`."""
    segments = zip_with(
        split(text, pattern),
        replacements,
        lambda prefix, repl: concat_ws("", prefix, repl),
    )
    return array_join(segments, "")
