"""The pieces of a public tokenizer's vocabulary, found in words by an Aho-Corasick automaton."""

from __future__ import annotations

import os

import ahocorasick
import sentencepiece

MODEL = "piece_bpe_32k.model"
WORD_START = "▁"

_built: dict[str, object] = {}


def built_once(name: str, build):
    """What ``build()`` makes, kept in a Python worker for later tasks that ask for the same name."""
    if name not in _built:
        _built.clear()
        _built[name] = build()
    return _built[name]


def default_model() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def load_pieces(path: str) -> list[tuple[str, float]]:
    """Ordinary pieces of a sentencepiece model with their scores, in order of their ids."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


def automaton(values: dict[str, object]):
    """An automaton that yields ``(last place, value)`` for every piece in a word, longer pieces
    that end at a place before shorter ones."""
    found = ahocorasick.Automaton()
    for piece, value in values.items():
        found.add_word(piece, value)
    found.make_automaton()
    return found


def words_of(text: str | None) -> list[str]:
    """Words between ASCII white space, each opened by the mark for a word start."""
    return [WORD_START + w.decode() for w in (text or "").encode("utf-8", "replace").split()]
