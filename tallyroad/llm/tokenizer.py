"""A serializable wrapper around a ``tokenizers`` tokenizer, shipped to executors in task closures."""

from dataclasses import dataclass, field
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tokenizers

from tallyroad.llm.arrays import lengths_to_offsets, python_values
from tallyroad.llm.word_cache import TOKEN_DTYPE, Encoded, WordCache

_WORDS_PER_CALL = 100

# Covers every type of boundary the word cache splits on, in contexts where some tokenizers merge across it.
_PROBE_TEXT = "One of the words, e.g.,this.\n\nIt's www.example.com:\r\n  if (x) {\n\t\ty = 1 000\xa0 ;\n} été.  "


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer defined by the contents of a ``tokenizer.json``. Never adds special tokens, pads or truncates.

    A special token's string inside a text is encoded as that token, matching the library's default.
    """

    definition: str = field(repr=False)

    @classmethod
    def from_file(cls, path: str) -> "Tokenizer":
        """Load the definition from a local file, which does not need to exist on the executors."""
        return cls(Path(path).read_text(encoding="utf-8"))

    @property
    def library(self) -> tokenizers.Tokenizer:
        """The underlying ``tokenizers.Tokenizer``, built once per process."""
        return _load(self.definition)

    def encode(self, texts: pa.Array) -> Encoded:
        """Return the concatenated token ids of all texts and the per-text offsets.

        Uses the word cache if a probe shows that the tokenizer encodes each word independently.
        """
        cache = _cache(self.definition)
        return (
            cache.encode(texts)
            if cache
            else _encode_in_batches(self.library, python_values(texts), per_call=1)
        )


@lru_cache(maxsize=2)
def _load(definition: str) -> tokenizers.Tokenizer:
    library = tokenizers.Tokenizer.from_str(definition)
    library.no_padding()
    library.no_truncation()
    library.post_processor = None
    return library


@lru_cache(maxsize=1)
def _cache(definition: str) -> WordCache | None:
    library = _load(definition)
    cache = WordCache(partial(_encode_in_batches, library))
    cached_ids, _ = cache.encode(pa.array([_PROBE_TEXT]))
    probe_matches = (
        cached_ids.tolist() == library.encode(_PROBE_TEXT, add_special_tokens=False).ids
    )
    added_tokens = library.get_added_tokens_decoder().values()
    spans_word_boundary = any(
        token.rstrip or set(token.content) & set(" \t\n\v\f\r.,")
        for token in added_tokens
    )
    return cache if probe_matches and not spans_word_boundary else None


def _encode_in_batches(
    library: tokenizers.Tokenizer, strings: list[str], per_call: int = _WORDS_PER_CALL
) -> Encoded:
    ids, counts = [], []
    for start in range(0, len(strings), per_call):
        batch = strings[start : start + per_call]
        encoding = library.encode(batch, is_pretokenized=True, add_special_tokens=False)
        ids.append(encoding.ids)
        counts += np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(batch)
        ).tolist()
    return np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE), lengths_to_offsets(
        counts
    )
