"""Published tokenizers behind one interface: `.model` files of sentencepiece and `.json` files of tokenizers.

The file is read where the job starts and sent along with the tasks, so executors need no copy of it.
"""

import os
from collections.abc import Callable
from functools import cached_property, partial
from itertools import chain, pairwise
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from panelspark.llm.batches import (
    sizes_to_offsets,
    strings_to_buffer,
    to_list_array,
    iter_slices,
    buffer_to_strings,
)

# The bytes with which a white-space character can begin in UTF-8, beside those up to the space itself.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_WORDS_PER_CALL = 256


class Vocabulary(Protocol):
    """A tokenizer that adds no special tokens, and neither truncates nor pads."""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The 32-bit ids of each text."""

    def token_starts(self, text: str) -> np.ndarray:
        """The code point at which each token of the text starts."""

    def is_stable(self, before: str, after: str) -> bool:
        """Whether, between these two characters, the tokens on either side never depend on the other side."""


def open_vocabulary(file: str, folder: str | None = None) -> Callable[[], Vocabulary]:
    """What a task calls to load the tokenizer. A relative `file` lies in `folder`, by default `$TOKENIZER_DIR`."""
    path = Path(folder or os.environ.get("TOKENIZER_DIR", "")) / file
    kinds = {".model": _SentencePiece, ".json": _Tokenizers}
    if path.suffix not in kinds:
        raise ValueError(
            f"{path} is neither a sentencepiece .model nor a tokenizers .json file"
        )
    return partial(kinds[path.suffix], path.read_bytes())


class _SentencePiece:
    def __init__(self, content: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return _encode_in_slices(texts, partial(self._model.encode, num_threads=1))

    def token_starts(self, text: str) -> np.ndarray:
        return np.array(
            [
                start
                for start, _ in self._model.encode_as_offset_mapping(text)["offsets"]
            ],
            np.int64,
        )

    def is_stable(self, before: str, after: str) -> bool:
        """No merge can cross between two characters that no piece has side by side.

        They must come through normalisation as they are, and one must be known, as unknown ones may be fused.
        """
        pair = (before + after).replace(" ", "▁")
        is_known = any(
            self._model.piece_to_id(character) != self._model.unk_id()
            for character in pair
        )
        return (
            tuple(pair) not in self._neighbours
            and (is_known or self._model.is_byte(self._model.piece_to_id("<0x00>")))
            and self._model.normalize(f".{before}{after}.").endswith(f".{pair}.")
        )

    @cached_property
    def _neighbours(self) -> set[tuple[str, str]]:
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        return set(chain.from_iterable(map(pairwise, pieces)))


class _Tokenizers:
    def __init__(self, content: bytes) -> None:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = tokenizers.Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()
        self._added = self._model.get_added_tokens_decoder()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Where words are known to be encoded one by one, each distinct word is encoded only once."""
        if not self._is_plain_byte_level():
            return _encode_in_slices(texts, self._ids)
        data, bounds = strings_to_buffer(texts)
        cuts = _word_bounds(data, bounds)
        words = pc.dictionary_encode(buffer_to_strings(data, cuts))
        per_word = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            per_word.offsets.take(np.searchsorted(cuts, bounds)), per_word.values
        )

    def token_starts(self, text: str) -> np.ndarray:
        return np.array(
            [
                start
                for start, _ in self._model.encode(
                    text, add_special_tokens=False
                ).offsets
            ],
            np.int64,
        )

    def is_stable(self, before: str, after: str) -> bool:
        """Tokens never cross a split of the pre-tokenizer, and one between a letter and a space needs no context."""
        pair = before + after
        splitter = self._model.pre_tokenizer
        if splitter is None or " " not in pair or not pair.strip(" ").isalpha():
            return False
        return any(
            start == 2 for _, (start, _) in splitter.pre_tokenize_str(f"a{pair}a")
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """To save calls, words that part by themselves are encoded as one string, whose tokens are then dealt out."""
        data, bounds = strings_to_buffer(words)
        is_cut = ~_space_split_mask(data)[bounds]
        is_cut[::_WORDS_PER_CALL] = True
        ids = _encode_in_slices(
            buffer_to_strings(data, bounds[is_cut]).cast(pa.large_string()), self._ids
        ).flatten()
        return to_list_array(
            ids,
            np.diff(
                np.searchsorted(
                    sizes_to_offsets(self._token_bytes[ids.to_numpy()]), bounds
                )
            ),
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """A byte-level token is spelled with one character per byte, and an added one as it is."""
        lengths = {
            token_id: len(token) for token, token_id in self._model.get_vocab().items()
        }
        lengths |= {
            token_id: len(added.content.encode())
            for token_id, added in self._added.items()
        }
        return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._model.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _is_plain_byte_level(self) -> bool:
        splitter = self._model.pre_tokenizer
        added = self._added.values()
        return (
            self._model.normalizer is None
            and isinstance(splitter, tokenizers.pre_tokenizers.ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
            and not any(
                token.lstrip or token.rstrip or token.content.split() != [token.content]
                for token in added
            )
        )


def _space_split_mask(data: np.ndarray) -> np.ndarray:
    """For each byte and the end: whether it is a space before no white space. The byte-level pattern splits there."""
    is_solid = (np.arange(256) > ord(" ")) & ~np.isin(
        np.arange(256), _WHITESPACE_LEAD_BYTES
    )
    parts = np.zeros(len(data) + 1, bool)
    parts[:-2] = (data[:-1] == ord(" ")) & is_solid[data[1:]]
    return parts


def _word_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Those places, the bounds of the texts, and line feeds after visible ASCII, where the pattern splits too."""
    is_cut = _space_split_mask(data)
    is_cut[text_bounds] = True
    is_cut[1:-1] |= (data[1:] == ord("\n")) & (data[:-1].view(np.int8) > ord(" "))
    return np.flatnonzero(is_cut)


def _encode_in_slices(
    texts: pa.Array, encode: Callable[[list[str]], list[list[int]]]
) -> pa.ListArray:
    parts = []
    for part in iter_slices(texts, 1 << 16):
        ids = encode(texts[part].to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        parts.append(
            to_list_array(
                np.fromiter(
                    chain.from_iterable(ids), np.uint32, sizes_to_offsets(sizes)[-1]
                ),
                sizes,
            )
        )
    return pa.concat_arrays(parts)
