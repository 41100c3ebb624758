"""Text tokenization using a vocabulary file from the ``tokenizers`` library."""

import json
import os
import string
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from signalframe.llm.arrays import (
    to_list_array,
    concat_lists,
    value_lengths,
    lengths_to_offsets,
    to_python_strings,
)
from signalframe.llm.words import WordCache, Words

# Preprocessing used by word-based CLIP-style tokenizers: lowercase the text, drop whitespace and
# treat each run of letters as a pre-token.
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Letters that this preprocessing leaves unchanged apart from lowercasing.
LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


@dataclass(frozen=True)
class DocumentTokenizer:
    """Encodes whole texts and appends ``end_id`` to each, adding no other special tokens."""

    definition: str = field(repr=False)
    end_id: int
    is_word_based: bool
    id_type: str

    @classmethod
    def load(cls, path: str | Path, end_id: int) -> "DocumentTokenizer":
        """Load a vocabulary file. Executors receive its contents, so they don't need the file."""
        definition = Path(path).read_text(encoding="utf-8")
        config = {key: value or {} for key, value in json.loads(definition).items()}
        is_word_based = (
            config["normalizer"].get("normalizers") == WORD_NORMALIZERS
            and config["pre_tokenizer"].get("pretokenizers") == WORD_PRE_TOKENIZERS
            and all(
                token["content"].startswith("<|") for token in config["added_tokens"]
            )
        )
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(
            definition, end_id, is_word_based, "<u2" if max_id < 2**16 else "<u4"
        )

    def start(self) -> Encoder:
        """Build an encoder that maps texts to a ragged array of token ids."""
        tokenizer = _ArrowTokenizer(self.definition, self.id_type)
        tokenize = (
            _WordEncoder(tokenizer) if self.is_word_based else tokenizer.encode_texts
        )

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            id_lists = tokenize(texts)
            offsets = lengths_to_offsets(value_lengths(id_lists))
            ids_with_eos = np.insert(
                id_lists.flatten().to_numpy(), offsets[1:], self.end_id
            )
            return ids_with_eos, offsets + np.arange(len(offsets))

        return encode


class _ArrowTokenizer:
    """Wraps ``tokenizers.Tokenizer`` to encode Arrow strings as Arrow lists of token ids."""

    def __init__(self, definition: str, id_type: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._list_type = pa.list_(pa.from_numpy_dtype(np.dtype(id_type)))

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode
        ids = (
            encode(text, add_special_tokens=False).ids
            for text in to_python_strings(texts)
        )
        return pa.array(ids, self._list_type)

    def encode_latin_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode lowercase ``LATIN_LETTERS`` runs with the model alone, at a third of the cost."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        tokenize = self._tokenizer.model.tokenize
        byte_level_map = {
            ord(letter): pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in LATIN_LETTERS
        }
        byte_level_pieces = (
            piece if piece.isascii() else piece.translate(byte_level_map)
            for piece in pieces.to_numpy(zero_copy_only=False)
        )
        ids, counts = [], []
        for tokens in map(tokenize, byte_level_pieces):
            ids += [token.id for token in tokens]
            counts.append(len(tokens))
        return to_list_array(
            pa.array(ids, self._list_type.value_type), lengths_to_offsets(counts)
        )


class _WordEncoder:
    """Encodes each distinct word once. Only valid for word-based vocabularies.

    Latin words are split from trailing punctuation and lowercased first, so all variants of a word
    share one cache entry. Other words go through the full tokenizer pipeline.
    """

    def __init__(self, tokenizer: _ArrowTokenizer):
        self._ids_of_letters = WordCache(tokenizer.encode_latin_pieces)
        self._ids_of_rest = WordCache(tokenizer.encode_texts)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        raw_words = words.spellings
        trimmed = pc.ascii_rtrim(words.spellings, string.punctuation)
        is_latin = pc.match_substring_regex(trimmed, f"^[{LATIN_LETTERS}]+$")
        letters = pc.utf8_lower(pc.if_else(is_latin, trimmed, "")).dictionary_encode()
        rest = pc.if_else(
            is_latin, pc.utf8_ltrim(raw_words, LATIN_LETTERS), raw_words
        ).dictionary_encode()

        encoded = [
            self._ids_of_letters(letters.dictionary),
            self._ids_of_rest(rest.dictionary),
        ]
        indices = np.column_stack(
            [letters.indices, rest.indices.to_numpy() + len(encoded[0])]
        )
        ids_by_piece = pa.concat_arrays(encoded).take(indices.ravel())
        ids_by_word = concat_lists(ids_by_piece, np.arange(0, len(ids_by_piece) + 1, 2))
        return concat_lists(ids_by_word.take(words.codes), words.offsets)
