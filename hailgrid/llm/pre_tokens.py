"""Pre-tokenization using Unicode 16 character classes, to match tiktoken.

The `regex` module supports newer Unicode versions, which classify more characters as letters and
numbers. Using those classes would change the token ids of any text containing such a character.
"""

import re

import regex

# Code points assigned as letters and numbers after Unicode 16.
_NEWER_UNICODE_LETTERS = (
    r"\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    r"\ua7f1\uab6c\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    r"\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011df1\U00016ea0-\U00016eb8"
    r"\U00016ebb-\U00016ed3\U00016ff2\U00016ff3\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    r"\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    r"\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    r"\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2"
    r"\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe\U0001e6ff"
    r"\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    r"\U0003d000-\U0003fc3f"
)
_NEWER_UNICODE_NUMBERS = (
    r"\U00011de0-\U00011de9\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    r"\U00016ff4-\U00016ff6"
)
# Check one wide range first, so that Latin text skips the long character class.
_NEWER_UNICODE_PATTERN = re.compile(
    rf"[\u0558-\U0010ffff](?<=[{_NEWER_UNICODE_LETTERS}{_NEWER_UNICODE_NUMBERS}])"
)
_NONCHARACTER = "\uffff"


# The annotation is quoted because it is serialized to executors and the class cannot be pickled.
def split_text(pattern: "regex.Pattern", text: str) -> list[str]:
    """Return all matches of `pattern`, treating characters added after Unicode 16 as unassigned.

    The pattern must not contain capture groups.
    """
    masked, n_masked = _NEWER_UNICODE_PATTERN.subn(_NONCHARACTER, text)
    if not n_masked:
        return pattern.findall(text, concurrent=False)
    return [
        text[slice(*match.span())]
        for match in pattern.finditer(masked, concurrent=False)
    ]
