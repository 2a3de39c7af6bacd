"""Dictionary-encoded words and lines for a slice of texts. Equal ids always mean equal strings."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelspark.llm.batches import strings_to_buffer

# ASCII character classes that are counted per line.
CHARACTER_KINDS = {
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": "0123456789",
    "symbol": "#*$%&|<>",
    "stop": ".,;:",
    "exclamation": "!?",
    "markup": "()[]{}=+/\\_~^`@",
}


class Words(NamedTuple):
    """Words in input order: `ids` indexes into `vocabulary`, and `owner` is the index of the parent string."""

    ids: np.ndarray
    owner: np.ndarray
    vocabulary: pa.Array


class Lines(NamedTuple):
    """Lines in input order, with their `text`, parent document index (`owner`) and per-line `counts`."""

    text: pa.Array
    owner: np.ndarray
    counts: dict[str, np.ndarray]


def split_words(strings: pa.Array) -> Words:
    """Split the strings on ASCII whitespace and dictionary-encode the words."""
    token_lists = pc.ascii_split_whitespace(strings)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = pc.dictionary_encode(tokens)
    parent_idx = pc.list_parent_indices(token_lists).to_numpy()
    return Words(
        encoded.indices.to_numpy()[is_word], parent_idx[is_word], encoded.dictionary
    )


def tuple_ids(*columns: np.ndarray) -> np.ndarray:
    """Assign dense ids to the distinct rows of non-negative integer columns, in order of first occurrence."""
    packed = np.zeros(len(columns[0]), np.int64)
    key_range = 1
    for column in columns:
        base = int(column.max(initial=0)) + 1
        if key_range * base >= 1 << 63:
            packed, key_range = _dense_ids(pa.array(packed)), len(packed)
        packed = packed * base + column
        key_range = key_range * base
    return _dense_ids(pa.array(packed))


def is_new(ids: np.ndarray) -> np.ndarray:
    """Flag the first occurrence of each id. The ids must come from `tuple_ids`."""
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0


def count_lines(texts: pa.Array) -> Lines:
    """Split the texts on newlines, giving at least one line per text, and compute these counts per line:

    * `chars`, `words`, `word_chars`, and the characters in each class of `CHARACTER_KINDS`;
    * `new_words`, not seen earlier in the text, and `echo_words`, equal to the previous word;
    * `repeat_words`, which belong to a word trigram that occurs more than once in the text;
    * `dup_lines`: 1 if the line contains a word and duplicates an earlier line of the text.
    """
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    doc_idx = pc.list_parent_indices(line_lists).to_numpy()
    words = split_words(lines)
    doc_idx_per_word = doc_idx[words.owner]
    doc_word_ids = tuple_ids(doc_idx_per_word, words.ids)
    word_metrics = {
        "words": None,
        "word_chars": pc.utf8_length(words.vocabulary).to_numpy()[words.ids],
        "new_words": is_new(doc_word_ids),
        "echo_words": np.diff(doc_word_ids, prepend=-1) == 0,
        "repeat_words": _in_repeated_window(doc_word_ids),
    }
    counts = {
        name: np.bincount(words.owner, weights, len(lines)).astype(np.int64)
        for name, weights in word_metrics.items()
    }
    counts["dup_lines"] = (counts["words"] > 0) & ~is_new(
        tuple_ids(doc_idx, _dense_ids(lines))
    )
    return Lines(
        lines,
        doc_idx,
        {
            "chars": pc.utf8_length(lines).to_numpy(),
            **counts,
            **_count_characters(lines),
        },
    )


def _dense_ids(values: pa.Array) -> np.ndarray:
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _in_repeated_window(ids: np.ndarray) -> np.ndarray:
    """Flag words in repeated trigrams. Texts never share ids, so a trigram spanning two texts is always unique."""
    trigram_ids = tuple_ids(ids[:-2], ids[1:-1], ids[2:])
    starts = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    mask = np.zeros(len(ids), bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask


def _count_characters(strings: pa.Array) -> dict[str, np.ndarray]:
    n_kinds = len(CHARACTER_KINDS)
    byte_to_kind = np.full(256, n_kinds, np.uint8)
    for kind, characters in enumerate(CHARACTER_KINDS.values()):
        byte_to_kind[list(characters.encode())] = kind
    data, offsets = strings_to_buffer(strings)
    positions = np.flatnonzero(byte_to_kind[data] < n_kinds)
    bins = (
        n_kinds * (np.searchsorted(offsets, positions, "right") - 1)
        + byte_to_kind[data[positions]]
    )
    return dict(
        zip(
            CHARACTER_KINDS,
            np.bincount(bins, minlength=n_kinds * len(strings)).reshape(-1, n_kinds).T,
        )
    )
