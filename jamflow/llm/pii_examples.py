"""Generate weakly labelled PII training examples from an unannotated corpus.

Corpus passages are labelled by the regex patterns. Those labels alone would only teach a tagger to
reproduce the patterns, so synthetic PII is injected too, including formats that the patterns miss.
Dates, prices and similar values are injected as hard negatives, so that the tagger does not
classify every number as PII.
"""

import re
import string
from collections.abc import Iterator, Sequence
from random import Random

from jamflow.llm.pii_patterns import Span, pattern_spans

# Template placeholders: # is a digit, N an integer up to 255, W a word and X eight hex digits.
PII_TEMPLATES = {
    "email": (
        "W@W.com",
        "W.W@W.org",
        "W.##@W#.W.com",
        "W_W#@W-W.co.uk",
        "W+W@W.W.net",
        "W [at] W [dot] com",
        "W.W(at)W.org",
    ),
    "ip": ("N.N.N.N",),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
    ),
}
NON_PII_TEMPLATES = (
    "N",
    "####",
    "######",
    "#.#",
    "#.N.#",
    "####-##-##",
    "##.##.####",
    "##/##/####",
    "##:##",
    "####-####",
    "(####)",
    "$#,###.##",
    "+N%",
    "@W",
    "W.com",
    "[W]",
    "(W)",
    "W-W",
    "WWWWWWWWWW",
    "978-#-##-######-#",
    "XXXX",
    'W = "XXXXX"',
)

_VALUE_SUFFIXES = (
    "",
    "",
    "",
    "",
    ".",
    ",",
    "!!",
    ";",
    ")",
    "***",
    "%%%",
    "###",
    "$$$",
    "&&&",
)
_PLACEHOLDER_PATTERN = re.compile("[#NWX]")
_PASSAGE_WORDS = 8


def generate_labelled_passages(
    texts: Sequence[str], count: int, seed: int = 0
) -> Iterator[tuple]:
    """Yield ``(passage, spans)`` samples, each injected with one PII and one non-PII value."""
    rng = Random(seed)
    tokenized_texts = [
        words for text in texts if (words := _remove_pattern_matches(text).split())
    ]
    for _ in range(count if tokenized_texts else 0):
        words = rng.choice(tokenized_texts)
        word_offset = rng.randrange(len(words))
        words = words[word_offset : word_offset + _PASSAGE_WORDS]
        non_pii_value = _fill_template(rng.choice(NON_PII_TEMPLATES), rng) + rng.choice(
            _VALUE_SUFFIXES
        )
        words.insert(rng.randint(0, len(words)), non_pii_value)
        kind, insert_index = rng.choice(list(PII_TEMPLATES)), rng.randint(0, len(words))
        pii_value = _fill_template(rng.choice(PII_TEMPLATES[kind]), rng)
        start = sum(len(word) + 1 for word in words[:insert_index])
        words.insert(insert_index, pii_value + rng.choice(_VALUE_SUFFIXES))
        yield " ".join(words), [Span(kind, start, start + len(pii_value))]


def extract_matched_passages(
    texts: Sequence[str], context_chars: int = 40
) -> Iterator[tuple]:
    """Yield ``(passage, spans)`` for each non-overlapping regex match and its context."""
    for text in texts:
        spans = pattern_spans(text)
        for prev_span, span, next_span in zip(
            [None, *spans], spans, [*spans[1:], None]
        ):
            start = max(span.start - context_chars, prev_span.end if prev_span else 0)
            end = min(
                span.end + context_chars, next_span.start if next_span else len(text)
            )
            if start <= span.start and span.end <= end:
                yield text[start:end], [
                    Span(span.kind, span.start - start, span.end - start)
                ]


def _remove_pattern_matches(text: str) -> str:
    offsets = [
        0,
        *(offset for span in pattern_spans(text) for offset in span[1:]),
        len(text),
    ]
    return " ".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))


def _fill_template(template: str, rng: Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: str(rng.randrange(rng.choice([10, 256, 256]))),
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 12))),
        "X": lambda: rng.randbytes(4).hex(),
    }
    return _PLACEHOLDER_PATTERN.sub(lambda match: generators[match[0]](), template)
